"""Structured Streaming jobs for incoming ledger lines, crosswalk entries and workbooks."""
