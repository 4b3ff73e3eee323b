"""DuckDB reference SQL used in tests, for the queries in this package that plain SQL can express."""

from ledger_audit.operators import sql

LEDGER_BY_INVOICE_DATE = f"""
    SELECT row_id, inv_ts, coalesce(strftime(inv_ts, '%Y-%m'), 'undated') AS inv_month,
           row_number() OVER (ORDER BY inv_ts, row_id) AS date_pos, timezone('UTC', loaded_at) AS loaded_clock
    FROM {sql.LINES}"""
