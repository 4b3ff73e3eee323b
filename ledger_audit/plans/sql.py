"""DuckDB reference SQL for this package's queries, used to compute expected results in tests."""

from ledger_audit.operators import sql


def report(selected: str, order_by: str = sql.LINE_ORDER) -> str:
    lines = sql.numbered(
        sql.filter_reportable(sql.with_invoice_totals(selected, "request_id,")),
        order_by,
        "PARTITION BY request_id",
    )
    return f"""(
        SELECT line.*, {sql.DISPLAY_IMAGE_COLUMNS}, printf('%03d', seq_no) AS seq_label,
               if(is_first, printf('S20%02d%02d-%03d.pdf', report_year % 100, months[1], seq_no), '0') AS exhibit_file,
               if(is_first, 4 * coalesce(len(images), 0), 0) AS link_count
        FROM {lines} line LEFT JOIN {sql.FIRST_ENTRIES} USING (invoice_no))"""


def lines_loaded_before(cutoff_date: str) -> str:
    return f"(SELECT * FROM {sql.LINES} WHERE loaded_at < TIMESTAMPTZ '{cutoff_date} 00:00:00+00')"


AUDIT_PERIOD = sql.single_period(2024, [10, 11, 12])
REPORT_LINES = report(sql.spans(AUDIT_PERIOD, fall_back=True))
REQUESTED_REPORT_LINES = report(sql.spans(sql.REQUESTED_PERIODS))

_RESULT_COLUMNS = f"first_amt, invoice_total, {sql.IMAGE_COLUMNS}, exhibit_file"
_QUARTERS = f"""(
    SELECT DISTINCT quarter AS request_id, year(inv_ts) AS report_year,
           range(3 * quarter(inv_ts) - 2, 3 * quarter(inv_ts) + 1) AS months
    FROM {sql.DATED_LINES})"""
_MONTHS = f"""(
    SELECT DISTINCT strftime(inv_ts, '%Y-%m') AS request_id, year(inv_ts) AS report_year, [month(inv_ts)] AS months
    FROM {sql.DATED_LINES})"""
QUARTERLY_REPORT_LINES = report(sql.spans(_QUARTERS))
_LISTED_MONTHS_ONLY = f"(SELECT * FROM {sql.single_period(2024, [10, 12])} JOIN {sql.LINES} ON {sql.IN_PERIOD})"

AUDIT_REPORT = f"""
    SELECT row_id, line_no, seq_no, invoice_no, vendor_name, property, billing_cat, gross_amt, {_RESULT_COLUMNS}
    FROM {REPORT_LINES}"""
AUDIT_REPORT_WHOLE_LEDGER = f"""
    SELECT row_id, line_no, seq_no, seq_label, invoice_no, {_RESULT_COLUMNS}
    FROM {report(sql.spans(sql.single_period(2030, [1]), fall_back=True))}"""
AUDIT_REPORT_STRICT = f"""
    SELECT row_id, line_no, seq_no, invoice_no, vendor_name, {_RESULT_COLUMNS}
    FROM {report(_LISTED_MONTHS_ONLY, f"first_vendor, invoice_no, {sql.LINE_ORDER}")}"""
AUDIT_REPORTS_BY_PERIOD = f"""
    SELECT request_id, row_id, line_no, seq_no, invoice_no, {_RESULT_COLUMNS} FROM {REQUESTED_REPORT_LINES}"""
REPORT_WITH_REVIEWS = f"""
    SELECT row_id, line_no, seq_no, line.invoice_no, review_id, combined_tax, state_tax, county_tax,
           other_local_tax, other_entity_tax, tax_sum, line.entity_tax_paid, notes
    FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY invoice_no) AS leads FROM {REPORT_LINES}) line
    LEFT JOIN {sql.CURRENT_REVIEWS} review ON if(leads, line.invoice_no, NULL) = review.invoice_no"""
REPORT_IMAGE_LINKS = (
    f"SELECT row_id, seq_no, {sql.links('is_first')} FROM {REPORT_LINES}"
)
FULL_REPORT = f"""
    SELECT seq_no, seq_label, owner, billing_cat_type, property, billing_cat, invoice_no, inv_date, acct_date,
           gross_amt, net_amt, interest, property_hid, vendor_code, vendor_name, addr_1, entity_tax_paid,
           billing_date, color_code, memo, loaded_at, first_amt, invoice_total, {sql.IMAGE_COLUMNS},
           {sql.links("is_first")}, exhibit_file, {sql.EMPTY_REVIEW_COLUMNS}, NULL::VARCHAR AS notes, row_id, line_no
    FROM {REPORT_LINES}"""
NARROW_REPORT = f"""
    SELECT * EXCLUDE (owner, billing_cat_type, net_amt, interest, property_hid, vendor_code, addr_1,
                      billing_date, color_code, memo, loaded_at)
    FROM ({FULL_REPORT})"""
REVIEWER_CSV_EXPORT = f"""
    SELECT line_no, seq_label, property, billing_cat, invoice_no, shown.inv_date AS inv_date_text,
           shown.acct_date AS acct_date_text, gross_amt, vendor_name, entity_tax_paid, first_amt, invoice_total,
           image_1, exhibit_file
    FROM {REPORT_LINES} JOIN ({sql.DISPLAY_DATES}) shown USING (row_id)"""
REPORT_REQUEST_VALIDATION = f"""
    SELECT request_id, status, year(first_day) AS report_year,
           if(status = 'ok', array_to_string(months, ','), NULL) AS month_list,
           strftime(first_day, 'S20%y%m-') AS exhibit_prefix,
           strftime(first_day, '%Y %m Sales Tax - ENTITY PY d1-4-4.xlsx') AS report_name,
           {sql.quarter_of("first_day")} || ' Invoices' AS cur_folder,
           {sql.quarter_of("first_day + INTERVAL 3 MONTH")} || ' Invoices' AS next_folder
    FROM (SELECT *, if(status = 'ok', make_date(report_year, months[1], 1), NULL) AS first_day
          FROM {sql.REQUESTS})"""
MONTHLY_REPORT_FILES = f"""
    SELECT request_id AS report_id, row_id, line_no, seq_no, memo, {_RESULT_COLUMNS} FROM {report(sql.spans(_MONTHS))}"""
MONTHLY_REPORT_WORKBOOKS = f"""
    SELECT period.months[1] AS report_month,
           printf('2024 %02d Sales Tax - ENTITY PY d1-4-4.xlsx', period.months[1]) AS report_name,
           count(row_id) AS line_count, coalesce(max(seq_no), 0) AS exhibit_count,
           coalesce(sum(first_amt), 0) AS amount, coalesce(sum(link_count), 0)::BIGINT AS link_count,
           min(invoice_no) FILTER (line_no = 1) AS top_invoice_no
    FROM {_MONTHS} period LEFT JOIN {report(sql.spans(_MONTHS))} USING (request_id)
    WHERE period.report_year = 2024 GROUP BY ALL"""
QUARTERLY_REPORTS_RESUME = f"""
    SELECT request_id AS quarter, count(row_id) AS line_count, count(DISTINCT invoice_no) AS invoice_count,
           coalesce(max(seq_no), 0) AS exhibit_count, coalesce(sum(first_amt), 0) AS amount,
           arg_max(exhibit_file, seq_no) FILTER (is_first) AS last_exhibit
    FROM {_QUARTERS} LEFT JOIN {QUARTERLY_REPORT_LINES} USING (request_id) GROUP BY request_id"""
QUARTERLY_REPORTS_REFRESH = f"""
    WITH earlier AS (SELECT *, 1 AS in_old FROM {report(sql.spans(_QUARTERS, lines_loaded_before("2025-02-01")))}),
    later AS (SELECT *, 1 AS in_new FROM {QUARTERLY_REPORT_LINES}),
    paired AS (SELECT request_id, first_amt, in_old, in_new
               FROM earlier FULL JOIN later USING (request_id, row_id, line_no, seq_no, invoice_total, first_amt)),
    unpaired AS (SELECT request_id FROM (FROM earlier UNION ALL FROM later)
                 GROUP BY request_id, row_id, line_no, seq_no, first_amt, invoice_total HAVING count(*) = 1)
    SELECT request_id AS quarter, count(in_old) AS old_lines, count(in_new) AS new_lines,
           coalesce(sum(first_amt * in_old), 0) AS old_amount, coalesce(sum(first_amt * in_new), 0) AS new_amount,
           request_id IN (FROM unpaired) AS changed
    FROM {_QUARTERS} LEFT JOIN paired USING (request_id) GROUP BY request_id"""
