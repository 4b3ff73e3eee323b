"""Reference DuckDB SQL for this package's queries, used by the tests to compute expected results."""

from ledger_audit.operators import sql
from ledger_audit.plans import sql as reports

_QUARTER_INVOICES = f"(FROM {sql.totals(sql.DATED_LINES, 'quarter, invoice_no')} WHERE NOT {sql.HAS_EXCLUDED_PREFIX})"
_VENDOR_INVOICES = f"""(
    SELECT *, first_ts::DATE AS bill_day FROM {sql.totals(sql.LINES, "vendor_name, invoice_no")}
    WHERE vendor_name IS NOT NULL AND first_ts IS NOT NULL AND total > 0 AND NOT {sql.HAS_EXCLUDED_PREFIX})"""
_INVOICE_IMAGES = (
    f"(SELECT DISTINCT invoice_no, unnest(images) AS image FROM {sql.FIRST_ENTRIES})"
)
_UNMATCHED = """(
    SELECT DISTINCT invoice_no FROM ledger_lines ANTI JOIN crosswalk_rows USING (invoice_no)
    WHERE invoice_no IS NOT NULL)"""


def _linked_slots_sql(report: str) -> str:
    return f"""(
        FROM (SELECT *, unnest([1, 2, 3, 4]) AS slot, unnest([{sql.IMAGE_COLUMNS}]) AS image FROM {report} WHERE is_first)
        WHERE {sql.is_valid_image("image")})"""


def _match_key_sql(column: str) -> str:
    return f"nullif(ltrim(upper(regexp_replace({column}, '[^A-Za-z0-9]', '', 'g')), '0'), '')"


def _connected_components_sql(edges: str) -> str:
    """Build SQL that labels each member with the smallest member connected to it through shared tokens."""
    return f"""(
        WITH RECURSIVE reached(leader, token) AS (
            SELECT min(member), token FROM {edges} GROUP BY token
            UNION
            SELECT leader, other.token FROM reached JOIN {edges} own USING (token)
            JOIN {edges} other USING (member))
        SELECT member, min(leader) AS leader FROM reached JOIN {edges} USING (token) GROUP BY ALL)"""


REPORT_RECONCILIATION = f"""
    WITH selected AS (FROM {sql.with_invoice_totals(sql.spans(sql.REQUESTED_PERIODS), "request_id,")})
    SELECT request_id,
           CASE WHEN is_duplicate IS NULL THEN 'outside_span' WHEN invoice_no IS NULL THEN 'no_invoice_no'
                WHEN abs(invoice_total) < 2000 THEN 'below_threshold' WHEN {sql.HAS_EXCLUDED_PREFIX} THEN 'excluded_prefix'
                WHEN is_duplicate THEN 'reported_repeat' ELSE 'reported_first' END AS fate,
           count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
           coalesce(sum(gross_amt), 0) AS gross_sum
    FROM (SELECT *, unnest((SELECT list(DISTINCT request_id) FROM selected)) AS request_id FROM ledger_lines)
    LEFT JOIN (SELECT request_id, row_id, is_duplicate, invoice_total FROM selected) USING (request_id, row_id)
    GROUP BY ALL"""
OUT_OF_PERIOD_REPORT_LINES = f"""
    SELECT request_id, row_id, invoice_no, seq_no, inv_ts,
           CASE WHEN inv_ts IS NULL THEN 'undated' WHEN date_pos < first_pos THEN 'before'
                WHEN date_pos > last_pos THEN 'after' ELSE 'gap_month' END AS reason,
           first_amt, count(*) OVER (PARTITION BY row_id) - 1 AS other_reports
    FROM {reports.REQUESTED_REPORT_LINES} QUALIFY {sql.IN_PERIOD} IS NOT true"""
REPORTED_SPEND_ROLLUP = f"""
    SELECT request_id, 2 - grouping(kind) - grouping(category) AS depth,
           coalesce(kind, 'all') AS billing_cat_type, coalesce(category, 'all') AS billing_cat,
           count(*) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
           sum(greatest(first_amt, 0)) AS debit_amt, sum(least(first_amt, 0)) AS credit_amt
    FROM (SELECT request_id, invoice_no, first_amt, coalesce(billing_cat_type, 'unknown') AS kind,
                 coalesce(billing_cat, 'unknown') AS category
          FROM {reports.REQUESTED_REPORT_LINES})
    GROUP BY request_id, ROLLUP (kind, category)"""
EXHIBIT_RENUMBERING = f"""
    SELECT invoice_no, old_seq_no, new_seq_no, old_total, new_total,
           CASE WHEN old_total IS NULL THEN 'added' WHEN new_total IS NULL THEN 'removed'
                WHEN old_total <> new_total THEN 'amount' WHEN old_seq_no <> new_seq_no THEN 'renumbered'
                ELSE 'same' END AS change
    FROM (SELECT invoice_no, min(seq_no) AS old_seq_no, invoice_total AS old_total
          FROM {reports.report(sql.spans(reports.AUDIT_PERIOD, reports.lines_loaded_before("2025-01-15"), True))}
          GROUP BY ALL)
    FULL JOIN (SELECT invoice_no, min(seq_no) AS new_seq_no, invoice_total AS new_total
               FROM {reports.REPORT_LINES} GROUP BY ALL) USING (invoice_no)"""

MATERIAL_INVOICES_BY_QUARTER = f"""
    SELECT quarter, invoice_no, total, line_count, charge_count, first_ts
    FROM {_QUARTER_INVOICES} WHERE abs(total) >= 2000"""
INVOICE_DENSE_RANKING = f"""
    SELECT invoice_no, row_number() OVER (ORDER BY total DESC, first_vendor, invoice_no) AS seq_no,
           printf('%03d', seq_no) AS seq_label, total, first_vendor, line_count
    FROM {sql.REPORTABLE_INVOICES}"""
PERIOD_CUTOFF_INVOICES = f"""
    SELECT invoice_no, coalesce(quarter, 'undated') AS quarter, part.total AS quarter_total,
           whole.total AS whole_total, count(*) OVER (PARTITION BY invoice_no) AS quarter_count,
           (abs(part.total) >= 2000) <> (abs(whole.total) >= 2000) AS flips
    FROM {sql.totals(sql.LINES, "quarter, invoice_no")} part JOIN {sql.INVOICES} whole USING (invoice_no)
    QUALIFY quarter_count > 1"""
SHARED_INVOICE_NUMBERS = f"""
    SELECT invoice_no, vendor_name, count(*) OVER (PARTITION BY invoice_no) AS vendor_count,
           own.total AS vendor_total, pool.total AS pooled_total,
           CASE WHEN abs(pool.total) >= 2000 AND abs(own.total) < 2000 THEN 'pulled_in'
                WHEN abs(pool.total) < 2000 AND abs(own.total) >= 2000 THEN 'pushed_out' ELSE 'none' END AS effect
    FROM {sql.totals(sql.LINES, "vendor_name, invoice_no")} own JOIN {sql.INVOICES} pool USING (invoice_no)
    WHERE vendor_name IS NOT NULL QUALIFY vendor_count > 1"""
EXCLUDED_INVOICE_REVIEW = f"""
    SELECT invoice_no, upper(left(invoice_no, 2)) AS prefix, total,
           regexp_full_match(substring(invoice_no, 3, 1), '[A-Za-z]') AS letter_follows,
           coalesce(len(images), 0) > 0 AS has_image, letter_follows OR has_image AS suspect
    FROM {sql.INVOICES} LEFT JOIN {sql.FIRST_ENTRIES} USING (invoice_no)
    WHERE abs(total) >= 2000 AND {sql.HAS_EXCLUDED_PREFIX}"""
THRESHOLD_SENSITIVITY = f"""
    SELECT quarter, threshold, count(*) FILTER (abs(total) >= threshold) AS invoice_count,
           sum(if(abs(total) >= threshold, line_count, 0))::BIGINT AS line_count,
           sum(if(abs(total) >= threshold, abs(total), 0)) AS abs_amount,
           abs_amount / nullif(sum(abs(total)), 0) AS coverage
    FROM (SELECT *, unnest([0, 500, 1000, 2000, 5000, 10000, 25000]) AS threshold FROM {_QUARTER_INVOICES})
    GROUP BY quarter, threshold"""
TOP_VENDORS_BY_QUARTER = f"""
    WITH material AS (SELECT quarter, invoice_no, sum(total) OVER (PARTITION BY quarter) AS whole
                      FROM {_QUARTER_INVOICES} WHERE abs(total) >= 2000),
    vendors AS (SELECT quarter, vendor_name, whole, sum(total) AS amount, count(*) AS invoice_count
                FROM {sql.totals(sql.DATED_LINES, "quarter, vendor_name, invoice_no")}
                JOIN material USING (quarter, invoice_no) WHERE vendor_name IS NOT NULL GROUP BY ALL)
    SELECT quarter, row_number() OVER (PARTITION BY quarter ORDER BY amount DESC, vendor_name) AS vendor_rank,
           vendor_name, amount, invoice_count, amount / nullif(whole, 0) AS share
    FROM vendors QUALIFY vendor_rank <= 10"""

DOUBLE_BILLED_INVOICES = f"""
    SELECT vendor_name, invoice_no, bill_day, total, lag(invoice_no) OVER alike AS earlier_invoice_no,
           bill_day - lag(bill_day) OVER alike AS days_apart
    FROM {_VENDOR_INVOICES} WINDOW alike AS (PARTITION BY vendor_name, total ORDER BY bill_day, invoice_no)
    QUALIFY days_apart <= 30"""
SPLIT_PURCHASES = f"""
    WITH wells AS (SELECT vendor_name, invoice_no, min(property) AS property FROM ledger_lines
                   GROUP BY ALL HAVING count(DISTINCT property) = 1),
    small AS (FROM {_VENDOR_INVOICES} JOIN wells USING (vendor_name, invoice_no) WHERE total < 2000)
    SELECT vendor_name, property, end_day, min(bill_day) AS start_day, count(*) AS bill_count,
           sum(total) AS week_total
    FROM (SELECT DISTINCT vendor_name, property, bill_day AS end_day FROM small)
    JOIN small USING (vendor_name, property)
    WHERE end_day - bill_day BETWEEN 0 AND 6 GROUP BY ALL HAVING week_total >= 2000"""
CREDIT_MATCHING = f"""
    WITH charges AS (
        SELECT *, abs(gross_amt) AS size,
               row_number() OVER (PARTITION BY vendor_name, property, gross_amt ORDER BY inv_ts, row_id) AS turn
        FROM {sql.with_invoice_totals(sql.LINES)} WHERE NOT is_duplicate AND vendor_name IS NOT NULL AND property IS NOT NULL)
    SELECT credit.row_id AS credit_row_id, credit.invoice_no AS credit_invoice_no, credit.gross_amt,
           debit.row_id AS debit_row_id, debit.invoice_no AS debit_invoice_no,
           credit.inv_ts::DATE - debit.inv_ts::DATE AS days_after
    FROM (FROM charges WHERE gross_amt < 0) credit
    LEFT JOIN (FROM charges WHERE gross_amt > 0) debit USING (vendor_name, property, size, turn)"""
CHARGE_AMOUNT_OUTLIERS = f"""
    SELECT min_row_id, invoice_no, vendor_name, billing_cat, gross_amt,
           quantile_disc(gross_amt, 0.5) OVER (PARTITION BY billing_cat) AS median_amt,
           gross_amt / median_amt AS ratio
    FROM (SELECT {sql.CHARGE_KEY}, min(row_id) AS min_row_id FROM ledger_lines
          WHERE billing_cat IS NOT NULL AND gross_amt > 0 GROUP BY ALL)
    QUALIFY gross_amt > 20 * median_amt::DECIMAL(28, 2)"""
RECURRING_CHARGES_ZEROED = f"""
    SELECT min(row_id) AS min_row_id, invoice_no, gross_amt, count(*) AS line_count,
           count(DISTINCT inv_ts::DATE) AS day_count, min(inv_ts)::DATE AS first_day,
           max(inv_ts)::DATE AS last_day, gross_amt * (day_count - 1) AS zeroed_amt
    FROM {sql.LINES} WHERE invoice_no IS NOT NULL AND gross_amt <> 0 GROUP BY {sql.CHARGE_KEY} HAVING day_count > 1"""

LEDGER_QUALITY_PROFILE = f"""
    WITH cells AS (
        SELECT strftime(timezone('UTC', loaded_at), '%Y-%m') AS load_month,
               unnest(['vendor_name', 'invoice_no', 'property', 'billing_cat', 'inv_date']) AS column_name,
               unnest([vendor_name, invoice_no, property, billing_cat, inv_date]) AS cell
        FROM ledger_lines)
    SELECT load_month, column_name, count(*) AS line_count, count(*) - count(cell) AS null_count,
           count(*) FILTER ({sql.blank("cell")}) AS blank_count,
           count(*) FILTER (NOT {sql.blank("cell")}
                            AND regexp_matches(cell, '^{sql.WHITESPACE_PATTERN}|{sql.WHITESPACE_PATTERN}$')) AS padded_count,
           count(DISTINCT cell) AS distinct_count, max(length(cell)) AS max_length,
           first(cell ORDER BY uses DESC, cell) AS top_value, max(uses) AS top_count
    FROM (SELECT *, count(cell) OVER (PARTITION BY load_month, column_name, cell) AS uses FROM cells)
    GROUP BY ALL"""
OWNER_SHARE_CHECK = f"""
    SELECT min(row_id) AS min_row_id, invoice_no, property, gross_amt, count(*) AS owner_count,
           coalesce(sum(net_amt), 0) AS net_sum, coalesce(sum(interest), 0) AS interest_sum,
           gross_amt - net_sum AS gap
    FROM (FROM ledger_lines QUALIFY row_number() OVER (PARTITION BY {sql.CHARGE_KEY}, owner ORDER BY row_id) = 1)
    WHERE invoice_no IS NOT NULL AND property IS NOT NULL GROUP BY {sql.CHARGE_KEY} HAVING abs(gap) > 0.05"""
QUARTER_COMPLETENESS = f"""
    WITH charges AS (
        SELECT quarter, {sql.CHARGE_KEY}, timezone('UTC', min(loaded_at))::DATE
               - last_day(date_trunc('quarter', min(inv_ts)) + INTERVAL 2 MONTH) AS delay
        FROM {sql.DATED_LINES} GROUP BY ALL)
    SELECT quarter, wait_days, count(*) FILTER (delay <= wait_days) AS charge_count,
           coalesce(sum(abs(gross_amt)) FILTER (delay <= wait_days), 0) AS abs_amount,
           charge_count / count(*) AS arrived_share
    FROM (SELECT *, unnest([0, 15, 30, 60, 90, 180]) AS wait_days FROM charges) GROUP BY quarter, wait_days"""

MISSING_IMAGE_WORKLIST = f"""
    WITH scanned AS (SELECT invoice_no FROM (SELECT invoice_no, unnest([{sql.IMAGE_COLUMNS}]) AS image FROM crosswalk_rows)
                     WHERE {sql.is_valid_image("image")})
    SELECT invoice_no, total, first_vendor,
           CASE WHEN images IS NULL THEN 'not_listed' WHEN invoice_no IN (FROM scanned) THEN 'in_later_row'
                ELSE 'empty_slots' END AS reason
    FROM {sql.REPORTABLE_INVOICES} LEFT JOIN {sql.FIRST_ENTRIES} USING (invoice_no)
    WHERE coalesce(len(images), 0) = 0"""
CROSSWALK_CONFLICTS = f"""
    SELECT invoice_no, image, kept.row_id AS kept_row_id, min(mention.row_id) AS found_row_id,
           if(found_row_id = kept_row_id, 'fifth_slot', 'later_row') AS cause,
           len(list_distinct(images)) AS kept_count
    FROM (SELECT invoice_no, row_id, unnest([{sql.IMAGE_COLUMNS}, image_5]) AS image FROM crosswalk_rows) mention
    JOIN {sql.FIRST_ENTRIES} kept USING (invoice_no)
    WHERE {sql.is_valid_image("image")} AND NOT list_contains(images, image)
    GROUP BY invoice_no, image, kept.row_id, images"""
LINK_TARGET_CHECK = f"""
    WITH places AS (SELECT lower(file_name) AS name, list(DISTINCT folder) AS folders FROM image_files GROUP BY ALL),
    checked AS (
        SELECT *, make_date(report_year, months[1], 1) AS first_day,
               list_contains(folders, {sql.quarter_of("first_day")} || ' Invoices') AS in_current,
               list_contains(folders, {sql.quarter_of("first_day + INTERVAL 3 MONTH")} || ' Invoices') AS in_next
        FROM {_linked_slots_sql(reports.REQUESTED_REPORT_LINES)} LEFT JOIN places ON name = lower(image))
    SELECT request_id, seq_no, slot, invoice_no, image,
           if(folders IS NULL, 'missing',
              ['elsewhere', 'current', 'next', 'both'][1 + in_current::INT + 2 * in_next::INT]) AS found_in,
           coalesce(len(folders), 0) AS folder_count
    FROM checked"""
EXHIBIT_MANIFEST = f"""
    WITH report AS {reports.REPORT_LINES},
    sources AS (FROM image_files WHERE folder IN ('2024 Q4 Invoices', '2025 Q1 Invoices')
                QUALIFY row_number() OVER (PARTITION BY lower(file_name)
                                           ORDER BY folder, modified_at DESC, size_bytes DESC, page_count DESC) = 1)
    SELECT exhibit_file, coalesce(slot, 0) AS slot, invoice_no, image, folder, size_bytes, page_count,
           (sum(page_count) OVER (PARTITION BY exhibit_file ORDER BY slot) - page_count + 1)::BIGINT AS first_page
    FROM (SELECT exhibit_file, invoice_no FROM report WHERE is_first)
    LEFT JOIN (SELECT exhibit_file, slot, image FROM {_linked_slots_sql("report")}) USING (exhibit_file)
    LEFT JOIN sources ON lower(file_name) = lower(image)"""
UNREFERENCED_IMAGE_FILES = f"""
    WITH named AS (SELECT lower(unnest([{sql.IMAGE_COLUMNS}, image_5])) AS name FROM crosswalk_rows),
    files AS (SELECT *, coalesce(lower(file_name) IN (FROM named), false) AS is_named FROM image_files
              QUALIFY row_number() OVER (PARTITION BY folder, file_name
                                         ORDER BY modified_at DESC, size_bytes DESC, checksum DESC) = 1)
    SELECT folder, file_name, size_bytes, checksum,
           coalesce(checksum IN (SELECT checksum FROM files WHERE is_named), false) AS is_copy
    FROM files WHERE NOT is_named"""
DUPLICATE_SCANS = f"""
    SELECT DISTINCT checksum, invoice_no, min(invoice_no) OVER alike AS first_invoice_no,
           count(DISTINCT invoice_no) OVER alike AS invoice_count,
           count(DISTINCT lower(image)) OVER alike AS name_count
    FROM {_INVOICE_IMAGES} JOIN image_files ON lower(file_name) = lower(image) WHERE checksum IS NOT NULL
    WINDOW alike AS (PARTITION BY checksum) QUALIFY invoice_count > 1 AND name_count > 1"""

CROSSWALK_NORMALIZED_MATCHES = f"""
    SELECT *, coalesce(crosswalk_invoice_no IN (SELECT invoice_no FROM ledger_lines), false) AS taken
    FROM (SELECT billed.invoice_no, {_match_key_sql("billed.invoice_no")} AS match_key, min(row_id) AS crosswalk_row_id,
                 arg_min(entry.invoice_no, row_id) AS crosswalk_invoice_no,
                 count(DISTINCT entry.invoice_no) AS candidate_count
          FROM {_UNMATCHED} billed JOIN crosswalk_rows entry
          ON {_match_key_sql("billed.invoice_no")} = {_match_key_sql("entry.invoice_no")} GROUP BY ALL)"""
CROSSWALK_TYPO_MATCHES = f"""
    WITH unused AS (SELECT invoice_no AS typed, min(row_id) AS crosswalk_row_id
                    FROM crosswalk_rows ANTI JOIN ledger_lines USING (invoice_no) GROUP BY ALL),
    pairs AS (SELECT *, length(typed) - length(invoice_no) AS growth FROM {_UNMATCHED} JOIN unused
              ON abs(length(typed) - length(invoice_no)) <= 1 AND levenshtein(invoice_no, typed) <= 4
              WHERE NOT {sql.blank("invoice_no")} AND NOT {sql.blank("typed")})
    SELECT invoice_no, typed AS crosswalk_invoice_no, crosswalk_row_id,
           ['deleted', 'replaced', 'inserted'][growth + 2] AS edit,
           count(*) OVER (PARTITION BY invoice_no) = 1 AND count(*) OVER (PARTITION BY typed) = 1 AS unambiguous
    FROM pairs
    WHERE list_bool_or(list_transform(range(length(invoice_no) + 1), lambda i: left(invoice_no, i) = left(typed, i)
          AND substring(invoice_no, i + if(growth = 1, 1, 2)) = substring(typed, i + if(growth = -1, 1, 2))))"""

REVIEW_VALIDATION = """
    WITH checked AS (
        SELECT DISTINCT *, coalesce(state_tax, 0)::DECIMAL(28, 2) + coalesce(county_tax, 0) AS computed,
               coalesce(combined_tax, 0) - computed AS combined_gap,
               tax_sum - computed - coalesce(other_local_tax, 0) AS sum_gap
        FROM tax_reviews)
    SELECT review_id, 'sum_mismatch' AS problem, invoice_no, reviewer, sum_gap AS difference
    FROM checked WHERE sum_gap <> 0
    UNION ALL SELECT review_id, 'combined_mismatch', invoice_no, reviewer, combined_gap
    FROM checked WHERE combined_gap <> 0 AND tax_sum IS NOT NULL
    UNION ALL SELECT review_id, 'unfinished', invoice_no, reviewer, NULL FROM checked WHERE tax_sum IS NULL
    UNION ALL SELECT review_id, 'unknown_invoice', invoice_no, reviewer, NULL
    FROM checked ANTI JOIN ledger_lines USING (invoice_no)"""
REVIEW_BACKLOG = f"""
    SELECT invoice_no, total,
           CASE WHEN review_id IS NULL THEN 'unreviewed' WHEN tax_sum IS NULL THEN 'unfinished'
                ELSE 'stale' END AS reason,
           review_id, row_number() OVER (ORDER BY abs(total) DESC, invoice_no) AS priority
    FROM {sql.REPORTABLE_INVOICES} LEFT JOIN {sql.CURRENT_REVIEWS} USING (invoice_no)
    WHERE tax_sum IS NULL OR last_charge_at > reviewed_at"""
REVIEWED_TAX_BY_QUARTER = f"""
    SELECT coalesce(report_quarter, 'unknown') AS report_quarter, count(*) AS invoice_count,
           count(*) FILTER (tax_sum <> 0) AS taxed_count, sum(total) AS invoice_amount,
           coalesce(sum(state_tax), 0) AS state_tax, coalesce(sum(county_tax), 0) AS county_tax,
           coalesce(sum(other_local_tax), 0) AS other_local_tax, sum(tax_sum) AS tax_sum,
           sum(if(len(images) > 0, 0, tax_sum)) AS undocumented_tax
    FROM {sql.REPORTABLE_INVOICES} JOIN {sql.CURRENT_REVIEWS} USING (invoice_no)
    LEFT JOIN {sql.FIRST_ENTRIES} USING (invoice_no) WHERE tax_sum IS NOT NULL GROUP BY 1"""
TAX_ALLOCATION_TO_OWNERS = f"""
    WITH weights AS (SELECT invoice_no, owner, sum(net_amt) AS weight
                     FROM (SELECT DISTINCT owner, {sql.CHARGE_KEY}, net_amt FROM ledger_lines WHERE owner IS NOT NULL)
                     GROUP BY ALL HAVING weight > 0),
    exact AS (SELECT *, (tax_sum::DECIMAL(28, 2) * 100)::HUGEINT AS tax, tax * (weight * 100)::HUGEINT AS part,
                     (sum(weight) OVER (PARTITION BY invoice_no) * 100)::HUGEINT AS whole
              FROM weights JOIN {sql.CURRENT_REVIEWS} USING (invoice_no) WHERE tax_sum > 0)
    SELECT invoice_no, owner, weight,
           (part // whole + (row_number() OVER (PARTITION BY invoice_no ORDER BY part % whole DESC, owner)
                             <= tax - sum(part // whole) OVER (PARTITION BY invoice_no))::INT
           )::DECIMAL(28, 0) * 0.01 AS allocated_tax
    FROM exact"""
OVERCHARGED_TAX_CANDIDATES = f"""
    WITH main AS (
        SELECT invoice_no, billing_cat AS main_cat
        FROM (SELECT DISTINCT {sql.CHARGE_KEY} FROM ledger_lines WHERE billing_cat IS NOT NULL)
        GROUP BY invoice_no, billing_cat
        QUALIFY row_number() OVER (PARTITION BY invoice_no
                                   ORDER BY coalesce(sum(abs(gross_amt)), 0) DESC, billing_cat) = 1)
    SELECT invoice_no, main_cat, tax_sum, count(*) OVER alike AS reviewed_count,
           count(nullif(tax_sum, 0)) OVER alike AS taxed_count
    FROM main JOIN {sql.CURRENT_REVIEWS} USING (invoice_no) WHERE tax_sum IS NOT NULL
    WINDOW alike AS (PARTITION BY main_cat) QUALIFY tax_sum > 0 AND 4 * taxed_count <= reviewed_count"""
REFUND_CLAIM_SCHEDULE = f"""
    WITH replaced AS (SELECT arg_min(substring(memo, 11), row_id) AS parent FROM ledger_lines
                      WHERE memo LIKE 'REBILL OF _%' GROUP BY invoice_no HAVING parent <> invoice_no),
    claim_days AS (
        SELECT invoice_no, coalesce(min(inv_ts) FILTER (quarter = report_quarter), min(inv_ts)) AS claim_day
        FROM {sql.DATED_LINES} JOIN {sql.CURRENT_REVIEWS} USING (invoice_no) GROUP BY invoice_no),
    judged AS (
        SELECT seq_no, exhibit_file, invoice_no, invoice_total, tax_sum,
               CASE WHEN review_id IS NULL THEN 'unreviewed' WHEN tax_sum IS NULL THEN 'unfinished'
                    WHEN tax_sum = 0 THEN 'untaxed'
                    WHEN {sql.quarter_of("claim_day")} IS DISTINCT FROM '2024 Q4' THEN 'other_period'
                    WHEN invoice_no IN (FROM replaced) THEN 'rebilled'
                    WHEN sign(tax_sum) * sign(total) < 0 OR abs(tax_sum) > abs(total) * 0.1 THEN 'implausible'
                    WHEN tax_sum > 0 AND link_count = 0 THEN 'no_scan' ELSE 'claimed' END AS status
        FROM {reports.REPORT_LINES} JOIN (SELECT invoice_no, total FROM {sql.INVOICES}) USING (invoice_no)
        LEFT JOIN {sql.CURRENT_REVIEWS} USING (invoice_no) LEFT JOIN claim_days USING (invoice_no)
        QUALIFY line_no = min(line_no) OVER (PARTITION BY invoice_no))
    SELECT *, sum(if(status = 'claimed', tax_sum, 0)) OVER (ORDER BY seq_no) AS claimed_so_far FROM judged"""
IMPLAUSIBLE_TAX_RATES = f"""
    SELECT invoice_no, review_id, total, tax_sum, tax_sum / total AS rate,
           if(rate < 0, 'wrong_sign', 'too_high') AS problem
    FROM {sql.REPORTABLE_INVOICES} JOIN {sql.CURRENT_REVIEWS} USING (invoice_no)
    WHERE rate < 0 OR abs(tax_sum) > abs(total) * 0.1"""
STATUTORY_TAX_LIMITS = f"""
    WITH charges AS (SELECT {sql.CHARGE_KEY}, min(inv_ts) AS billed FROM {sql.LINES}
                     WHERE invoice_no IS NOT NULL GROUP BY ALL),
    rated AS (
        SELECT invoice_no, gross_amt,
               (SELECT coalesce(state_rate, 0) + coalesce(county_rate, 0) + coalesce(local_rate, 0) FROM tax_rates
                WHERE property = charges.property AND valid_from <= billed
                ORDER BY valid_from DESC, rate_id DESC LIMIT 1) AS rate
        FROM charges),
    limits AS (
        SELECT invoice_no, count(*) AS charge_count, count(*) - count(rate) AS unrated_count,
               round(coalesce(sum(tax) FILTER (gross_amt < 0), 0), 2) AS min_tax,
               round(coalesce(sum(tax) FILTER (gross_amt > 0), 0), 2) AS max_tax
        FROM (SELECT *, gross_amt::DECIMAL(28,2) * coalesce(rate, 0.1)::DECIMAL(6,4) AS tax FROM rated) GROUP BY ALL)
    SELECT limits.*, tax_sum,
           CASE WHEN tax_sum IS NULL THEN 'unchecked' WHEN tax_sum > max_tax + 0.05 THEN 'too_high'
                WHEN tax_sum < min_tax - 0.05 THEN 'too_low' ELSE 'fits' END AS verdict
    FROM limits LEFT JOIN {sql.CURRENT_REVIEWS} USING (invoice_no)"""

MONETARY_UNIT_SAMPLE = f"""
    SELECT invoice_no, total, sum(total) OVER (ORDER BY invoice_no) AS running_total,
           (((running_total + 50000) * 100)::HUGEINT // 10000000
            - ((running_total - total + 50000) * 100)::HUGEINT // 10000000)::BIGINT AS hits
    FROM {sql.INVOICES} WHERE total > 0 AND NOT {sql.HAS_EXCLUDED_PREFIX} QUALIFY hits > 0"""
SMALL_INVOICE_SAMPLE = f"""
    SELECT invoice_no, total, floor(total / 500)::INT AS stratum, count(*) OVER (PARTITION BY stratum) AS stratum_size,
           row_number() OVER (PARTITION BY stratum ORDER BY sha256(invoice_no)) AS draw_no,
           stratum_size / ceil(stratum_size / 20) AS weight
    FROM {sql.INVOICES} WHERE total > 0 AND total < 2000 AND NOT {sql.HAS_EXCLUDED_PREFIX}
    QUALIFY draw_no <= ceil(stratum_size / 20)"""
SMALL_INVOICE_TAX_PROJECTION = f"""
    WITH latest AS (FROM sample_reviews
                    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY reviewed_at DESC, review_id DESC) = 1),
    strata AS (
        SELECT stratum AS band, stratum_size AS size, count(*) AS drawn, count(tax_sum) AS n, sum(tax_sum) AS tax,
               stratum_size * avg(tax_sum) AS projected,
               if(n = stratum_size, 0, stratum_size * (stratum_size - n) * var_samp(tax_sum) / n) AS variance
        FROM ({SMALL_INVOICE_SAMPLE}) LEFT JOIN latest USING (invoice_no) GROUP BY stratum, stratum_size)
    SELECT coalesce(band::VARCHAR, 'all') AS stratum, sum(size)::BIGINT AS stratum_size,
           sum(drawn)::BIGINT AS drawn_count, sum(n)::BIGINT AS reviewed_count, coalesce(sum(tax), 0) AS sample_tax,
           if(count(projected) = count(*), sum(projected), NULL) AS projected_tax,
           if(count(variance) = count(*), sqrt(sum(variance)), NULL) AS std_error,
           projected_tax - 1.96 * std_error AS ci_low, projected_tax + 1.96 * std_error AS ci_high
    FROM strata GROUP BY ROLLUP (band) HAVING count(*) > 0"""

VENDOR_IDENTITY_GROUPS = rf"""
    WITH lines AS (SELECT vendor_name AS member, if({sql.blank("vendor_code")}, NULL, vendor_code) AS code,
                          nullif(regexp_replace(lower(vendor_name), '[^\p{{L}}\p{{Nd}}]', '', 'g'), '') AS folded
                   FROM ledger_lines WHERE NOT {sql.blank("vendor_name")}),
    holdings AS (SELECT DISTINCT member, unnest(['code ' || code, 'folded ' || folded, 'name ' || member]) AS token
                 FROM lines)
    SELECT DISTINCT member AS vendor_name, leader AS group_name, count(DISTINCT member) OVER business AS name_count,
           count(DISTINCT code) OVER business AS code_count, count(*) OVER business AS line_count
    FROM lines JOIN {_connected_components_sql("holdings")} USING (member) WINDOW business AS (PARTITION BY leader)"""
SHARED_SCAN_BUNDLES = f"""
    WITH holdings AS (SELECT invoice_no AS member, image AS token FROM {_INVOICE_IMAGES})
    SELECT DISTINCT member AS invoice_no, leader AS bundle_id, count(DISTINCT member) OVER bundle AS invoice_count,
           count(DISTINCT token) OVER bundle AS image_count
    FROM holdings JOIN {_connected_components_sql("holdings")} USING (member) WINDOW bundle AS (PARTITION BY leader)"""
REBILL_CHAINS = """
    WITH RECURSIVE parents AS (
        SELECT invoice_no, arg_min(substring(memo, 11), row_id) AS parent FROM ledger_lines
        WHERE invoice_no IS NOT NULL AND starts_with(memo, 'REBILL OF ') AND length(memo) > 10 GROUP BY ALL),
    walks AS (SELECT invoice_no, [parent] AS trail FROM parents
              UNION ALL
              SELECT walks.invoice_no, list_append(trail, parent) FROM walks
              JOIN parents ON parents.invoice_no = trail[-1] WHERE NOT list_contains(trail, parent))
    SELECT invoice_no, parent AS parent_invoice_no, trail[-1] AS root_invoice_no, len(trail) AS depth,
           CASE WHEN trail IS NULL THEN 'loop'
                WHEN trail[-1] IN (SELECT invoice_no FROM ledger_lines) THEN 'traced'
                ELSE 'unknown_root' END AS status
    FROM parents
    LEFT JOIN (FROM walks WHERE trail[-1] NOT IN (SELECT invoice_no FROM parents)) USING (invoice_no)"""
