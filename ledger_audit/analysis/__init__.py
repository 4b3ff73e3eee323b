"""Audit controls and worklists for the report: gaps in its rules, missing scans and review priorities."""
