"""DuckDB reference queries used by the tests to verify each incremental table's final contents."""

from ledger_audit.operators import sql

CROSSWALK_MERGE = f"SELECT invoice_no, row_id, {sql.DISPLAY_IMAGE_COLUMNS}, entry_count FROM {sql.FIRST_ENTRIES}"
REVIEW_UPSERT = f"""
    SELECT invoice_no, review_id, reviewed_at, reviewer, combined_tax, state_tax, county_tax, other_local_tax,
           other_entity_tax, tax_sum, entity_tax_paid, notes, version_count
    FROM {sql.CURRENT_REVIEWS}"""
INVOICE_TOTAL_HISTORY = f"""
    WITH charges AS (SELECT {sql.CHARGE_KEY}, timezone('UTC', min(loaded_at))::DATE AS valid_from
                     FROM ledger_lines WHERE invoice_no IS NOT NULL GROUP BY ALL),
    days AS (SELECT DISTINCT invoice_no, valid_from,
                    coalesce(sum(gross_amt) OVER (PARTITION BY invoice_no ORDER BY valid_from), 0) AS total
             FROM charges),
    changes AS (FROM days
                QUALIFY total IS DISTINCT FROM lag(total) OVER (PARTITION BY invoice_no ORDER BY valid_from))
    SELECT invoice_no, valid_from, lead(valid_from) OVER (PARTITION BY invoice_no ORDER BY valid_from) AS valid_to,
           total, abs(total) >= 2000 AS material
    FROM changes"""
