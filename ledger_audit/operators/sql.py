"""DuckDB reference SQL that defines the expected results of this package's queries for the tests.

The SQL uses global windows and non-equi joins, which keeps it short and independent of the Spark jobs'
partitioning. The SQL helpers at the top are shared with the other packages.
"""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
CHARGE_KEY = "vendor_name, invoice_no, property, billing_cat, gross_amt"
LINE_ORDER = (
    "vendor_name, invoice_no, property, billing_cat, gross_amt DESC, inv_ts, row_id"
)
IMAGE_COLUMNS = "image_1, image_2, image_3, image_4"
HAS_EXCLUDED_PREFIX = "(upper(left(invoice_no, 2)) IN ('GJ', 'PE'))"


def blank(expr: str) -> str:
    return f"regexp_full_match({expr}, '{WHITESPACE_PATTERN}*')"


def is_valid_image(image: str) -> str:
    return f"coalesce({image} <> '0' AND NOT regexp_full_match({image}, '{WHITESPACE_PATTERN}*(nan)?{WHITESPACE_PATTERN}*'), false)"


def quarter_of(timestamp: str) -> str:
    return f"(strftime({timestamp}, '%Y') || ' Q' || quarter({timestamp}))"


def link(root: str, quarter: str, image: str, is_first: str = "true") -> str:
    path = rf"""'{root}\Images MP-BC-AP R4Q2\' || {quarter} || ' Invoices\' || replace({image}, '"', '""')"""
    return f"""if({is_first} AND {is_valid_image(image)}, '=HYPERLINK("' || {path} || '", "' || {path} || '")', '0')"""


def links(is_first: str) -> str:
    return ", ".join(
        f"{link(root, quarter, f'image_{slot}', is_first)} AS {storage}_{slot}_{suffix}"
        for storage, root in (("dropbox", "www.dropbox.com"), ("drive", "F:"))
        for slot in (1, 2, 3, 4)
        for suffix, quarter in (("cur", "'2024 Q4'"), ("next", "'2025 Q1'"))
    )


def totals(lines: str, group_by: str = "invoice_no") -> str:
    return f"""(
        SELECT {group_by}, coalesce(sum(gross_amt), 0) AS total, sum(copies)::BIGINT AS line_count,
               count(*) AS charge_count, min(vendor_name) AS first_vendor, min(first_ts) AS first_ts,
               max(arrived_at) AS last_charge_at, max(last_loaded_at) AS last_loaded_at
        FROM (SELECT {group_by}, {CHARGE_KEY}, count(*) AS copies, min(inv_ts) AS first_ts,
                     min(loaded_at) AS arrived_at, max(loaded_at) AS last_loaded_at
              FROM {lines} WHERE invoice_no IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)"""


def numbered(lines: str, order_by: str = LINE_ORDER, partition_clause: str = "") -> str:
    return f"""(
        SELECT *, sum(is_first::INT) OVER ({partition_clause} ORDER BY line_no)::BIGINT AS seq_no
        FROM (SELECT *, row_number() OVER report AS line_no,
                     coalesce(invoice_no <> lag(invoice_no) OVER report, true) AS is_first
              FROM {lines} WINDOW report AS ({partition_clause} ORDER BY invoice_total DESC, {order_by})))"""


LINES = rf"""(
    SELECT *, {quarter_of("inv_ts")} AS quarter
    FROM (SELECT *, if(regexp_full_match(inv_date, ' *(\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{{4}}) *'),
                       try_strptime(trim(inv_date), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']),
                       NULL) AS inv_ts
          FROM ledger_lines))"""
DATED_LINES = f"(SELECT * FROM {LINES} WHERE inv_ts IS NOT NULL)"
INVOICES = totals(LINES)
REPORTABLE_INVOICES = (
    f"(SELECT * FROM {INVOICES} WHERE abs(total) >= 2000 AND NOT {HAS_EXCLUDED_PREFIX})"
)
DISPLAY_IMAGE_COLUMNS = ", ".join(
    f"if(NOT {blank(name)}, {name}, '0') AS {name}"
    for name in IMAGE_COLUMNS.split(", ")
)
FIRST_ENTRIES = f"""(
    SELECT *, list_filter([{IMAGE_COLUMNS}], lambda image: {is_valid_image("image")}) AS images,
           count(*) OVER (PARTITION BY invoice_no) AS entry_count
    FROM crosswalk_rows WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY row_id) = 1)"""
CURRENT_REVIEWS = """(
    SELECT *, count(DISTINCT review_id) OVER (PARTITION BY invoice_no) AS version_count
    FROM tax_reviews WHERE invoice_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_no ORDER BY reviewed_at DESC, review_id DESC) = 1)"""
REQUESTS = r"""(
    SELECT request_id, try_cast(year_text AS INT) AS report_year,
           list_transform(string_split(months_text, ','), lambda item: try_cast(item AS INT)) AS months,
           CASE WHEN NOT coalesce(regexp_full_match(year_text, ' *\d{4} *'), false) THEN 'bad_year'
                WHEN regexp_full_match(months_text, ' *\d\d? *(, *\d\d? *)*')
                     AND list_min(months) >= 1 AND list_max(months) <= 12 THEN 'ok'
                ELSE 'bad_months' END AS status
    FROM report_requests)"""
REQUESTED_PERIODS = (
    f"(SELECT request_id, report_year, months FROM {REQUESTS} WHERE status = 'ok')"
)
IN_PERIOD = "(year(inv_ts) = report_year AND list_contains(months, month(inv_ts)))"


def single_period(year: int, months: list[int]) -> str:
    return f"(SELECT 0 AS request_id, {year} AS report_year, {months} AS months)"


def spans(periods: str, lines: str = LINES, fall_back: bool = False) -> str:
    return f"""(
        WITH placed AS (SELECT *, row_number() OVER (ORDER BY inv_ts, row_id) AS date_pos FROM {lines}),
        bounds AS (SELECT request_id, report_year, months, min(date_pos) AS first_pos, max(date_pos) AS last_pos
                   FROM {periods} LEFT JOIN placed ON {IN_PERIOD} GROUP BY ALL)
        SELECT * FROM bounds JOIN placed
        ON date_pos BETWEEN first_pos - 1 AND last_pos + 1 OR ({fall_back} AND first_pos IS NULL))"""


def with_invoice_totals(lines: str, partition_prefix: str = "") -> str:
    return f"""(
        SELECT *, if(invoice_no IS NULL, NULL, coalesce(sum(first_amt) OVER invoice, 0)) AS invoice_total,
               min(vendor_name) OVER invoice AS first_vendor
        FROM (SELECT *, first(row_id) OVER (PARTITION BY {partition_prefix} {CHARGE_KEY} ORDER BY inv_ts, row_id) AS first_row_id,
                     first_row_id <> row_id AS is_duplicate, if(is_duplicate, 0, gross_amt) AS first_amt
              FROM {lines})
        WINDOW invoice AS (PARTITION BY {partition_prefix} invoice_no))"""


def filter_reportable(lines: str) -> str:
    return f"(SELECT * FROM {lines} WHERE abs(invoice_total) >= 2000 AND NOT {HAS_EXCLUDED_PREFIX})"


_CHARGE_LINE_COLUMNS = f"row_id, {CHARGE_KEY}, inv_ts"
_LINES_WITH_TOTALS = with_invoice_totals(LINES)
_RUNS = numbered(filter_reportable(_LINES_WITH_TOTALS))
EMPTY_REVIEW_COLUMNS = ", ".join(
    f"NULL::DECIMAL(18, 2) AS {name}"
    for name in (
        "combined_tax",
        "state_tax",
        "county_tax",
        "other_local_tax",
        "other_entity_tax",
        "tax_sum",
    )
)

PARSED_DATES = f"SELECT row_id, inv_date, inv_ts FROM {LINES}"
LINES_IN_MONTHS = f"SELECT {_CHARGE_LINE_COLUMNS} FROM {LINES} WHERE year(inv_ts) = 2024 AND month(inv_ts) IN (10, 12)"
LINES_IN_SPAN = (
    f"SELECT {_CHARGE_LINE_COLUMNS} FROM {spans(single_period(2024, [10, 12]))}"
)
LINES_OF_EMPTY_PERIOD = f"SELECT {_CHARGE_LINE_COLUMNS} FROM {spans(single_period(2030, [1]), fall_back=True)}"
PERIOD_BOUNDS = f"""
    SELECT request_id, count(*) FILTER {IN_PERIOD} AS match_count,
           min(inv_ts) FILTER {IN_PERIOD} AS first_ts, max(inv_ts) FILTER {IN_PERIOD} AS last_ts,
           min(row_id) FILTER (date_pos < first_pos) AS before_row_id,
           min(row_id) FILTER (date_pos > last_pos) AS after_row_id, count(row_id) AS selected_count
    FROM (SELECT request_id FROM {REQUESTED_PERIODS})
    LEFT JOIN {spans(REQUESTED_PERIODS, fall_back=True)} USING (request_id) GROUP BY ALL"""
DUPLICATE_FLAGS = f"SELECT row_id, first_row_id, is_duplicate FROM {_LINES_WITH_TOTALS}"
FIRST_AMOUNTS = f"SELECT row_id, gross_amt, first_amt FROM {_LINES_WITH_TOTALS}"
LINE_TOTALS = f"SELECT row_id, invoice_no, invoice_total FROM {_LINES_WITH_TOTALS}"
MATERIAL_LINES = f"{LINE_TOTALS} WHERE abs(invoice_total) >= 2000"
VENDOR_LINES = f"SELECT row_id, invoice_no FROM ledger_lines WHERE {HAS_EXCLUDED_PREFIX} IS NOT true"
REPEATED_LINE_FLAGS = f"""
    SELECT row_id, row_number() OVER (ORDER BY {LINE_ORDER}) AS line_pos, first_row_id,
           is_duplicate AS is_repeat, first_amt, invoice_total
    FROM {_LINES_WITH_TOTALS}"""
DATE_POSITIONS = f"""
    SELECT row_id, invoice_no, inv_ts, row_number() OVER (ORDER BY inv_ts, row_id) AS date_pos FROM {LINES}"""
LINE_POSITIONS = (
    f"SELECT row_id, row_number() OVER (ORDER BY {LINE_ORDER}) AS line_pos FROM {LINES}"
)
REPORT_POSITIONS = (
    f"SELECT row_id, invoice_total, line_no FROM {numbered(_LINES_WITH_TOTALS)}"
)
RUN_STARTS = f"SELECT row_id, invoice_no, is_first FROM {_RUNS}"
RUN_NUMBERS = f"SELECT row_id, invoice_no, line_no, seq_no, is_first FROM {_RUNS}"
INVOICE_NUMBERS = f"""
    SELECT row_id, invoice_no, line_no, seq_no, is_first
    FROM {numbered(filter_reportable(_LINES_WITH_TOTALS), f"first_vendor, invoice_no, {LINE_ORDER}")}"""
SEQUENCE_LABELS = (
    f"SELECT row_id, seq_no, printf('%03d', seq_no) AS seq_label FROM {_RUNS}"
)
EXHIBIT_FILES = f"SELECT row_id, if(is_first, printf('S202410-%03d.pdf', seq_no), '0') AS exhibit_file FROM {_RUNS}"
CROSSWALK_ENTRIES = f"SELECT row_id, invoice_no, {IMAGE_COLUMNS} FROM crosswalk_rows"
IMAGE_SLOTS = f"SELECT row_id, {DISPLAY_IMAGE_COLUMNS} FROM crosswalk_rows"
IMAGE_LOOKUP = (
    f"SELECT invoice_no, row_id, {DISPLAY_IMAGE_COLUMNS} FROM {FIRST_ENTRIES}"
)
LINE_IMAGES = f"""
    SELECT line.row_id, invoice_no, {DISPLAY_IMAGE_COLUMNS}
    FROM ledger_lines line LEFT JOIN {FIRST_ENTRIES} USING (invoice_no)"""
FIRST_IMAGE_LINKS = f"""
    SELECT row_id, {link("F:", quarter_of("timezone('UTC', indexed_at)"), "image_1")} AS link FROM crosswalk_rows"""
INVOICE_LINKS = f"SELECT invoice_no, {links('true')} FROM {FIRST_ENTRIES}"
LINE_QUARTERS = f"""
    SELECT row_id, quarter AS cur_quarter, {quarter_of("inv_ts + INTERVAL 3 MONTH")} AS next_quarter
    FROM {DATED_LINES}"""
MONTHLY_REPORT_NAMES = f"""
    SELECT strftime(inv_ts, '%Y %m Sales Tax - ENTITY PY d1-4-4.xlsx') AS report_name, count(*) AS line_count
    FROM {DATED_LINES} GROUP BY ALL"""
CLOCK_TIMES = "SELECT row_id, acct_date, timezone('UTC', loaded_at) AS loaded_at FROM ledger_lines"
DISPLAY_DATES = f"""
    SELECT row_id, coalesce(strftime(inv_ts, '%-m/%-d/%Y %-I:%M %p'), inv_date) AS inv_date,
           strftime(acct_date, '%-m/%-d/%Y %-I:%M %p') AS acct_date
    FROM {LINES}"""
REVIEW_SHEET = f"SELECT row_id, {EMPTY_REVIEW_COLUMNS}, entity_tax_paid, NULL::VARCHAR AS notes FROM ledger_lines"
