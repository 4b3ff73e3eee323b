"""End-to-end report jobs: single-period, multi-period, quarterly publishing and workbook-to-workbook."""
