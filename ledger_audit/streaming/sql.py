"""DuckDB reference queries used by the tests to verify each streaming job's final output."""

from ledger_audit.operators import sql

STREAM_DISTINCT_CHARGES = f"SELECT DISTINCT {sql.CHARGE_KEY} FROM ledger_lines"
STREAM_REPORTABLE_INVOICES = f"""
    SELECT invoice_no, total, line_count, charge_count, last_loaded_at FROM {sql.REPORTABLE_INVOICES}"""
STREAM_IMAGE_MATCHING = f"""
    SELECT invoice_no, first_loaded_at, row_id AS crosswalk_row_id, indexed_at,
           coalesce(len(images), 0) AS image_count,
           CASE WHEN row_id IS NULL THEN 'waiting' WHEN image_count = 0 THEN 'no_image' ELSE 'matched' END AS status
    FROM (SELECT invoice_no, min(loaded_at) AS first_loaded_at
          FROM ledger_lines WHERE invoice_no IS NOT NULL GROUP BY ALL)
    LEFT JOIN {sql.FIRST_ENTRIES} USING (invoice_no)"""
STREAM_LATE_LINE_MONITOR = f"""
    SELECT load_day, count(*) AS line_count, coalesce(sum(net_amt), 0) AS net_sum,
           count(*) FILTER (inv_ts IS NULL) AS undated_count, count(*) FILTER (is_late) AS late_count,
           min(quarter) FILTER (is_late) AS oldest_quarter
    FROM (SELECT *, timezone('UTC', loaded_at)::DATE AS load_day, inv_ts < date_trunc('quarter', load_day) AS is_late
          FROM {sql.LINES})
    GROUP BY ALL"""
