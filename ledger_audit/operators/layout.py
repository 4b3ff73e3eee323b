"""Report layout: labels, links, review columns, column order and hidden columns.

These transforms read ``report_year`` and ``report_month`` from each line, so they can process many reports at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledger_audit import schema
from ledger_audit.functions.dates import display_date
from ledger_audit.functions.labels import (
    exhibit_filename,
    hyperlink,
    scan_folders,
    sequence_label,
)
from ledger_audit.operators.columns import as_timestamp_ntz
from ledger_audit.rules import STANDARD_RULES, AuditRules, LinkStyle, Period

DATE_COLUMNS = ("inv_date", "acct_date")

# Columns added between the ledger columns and the review columns, in output order.
DERIVED_COLUMNS = (
    *schema.AMOUNT_HEADERS,
    *schema.IMAGE_COLUMNS,
    *schema.LINK_COLUMNS,
    *schema.EXHIBIT_HEADERS,
)
# The last two columns of a stored report: the ledger row key and the sort order.
POSITION_COLUMNS = ("row_id", "line_no")
# Intermediate columns used to build a report and excluded from the output.
LINE_GROUP_COLUMNS = (
    *("row_range", "stack_size", "stack_place", "starts_run", "starts_charge"),
    *("last_line_no", "last_position", "sort_task", "_piece", "_repeats"),
)
INTERMEDIATE_COLUMNS = (
    "is_first",
    "is_duplicate",
    "has_amounts",
    "report_id",
    "report_year",
    "report_month",
)
RESERVED_COLUMNS = frozenset(
    (
        *schema.SEQUENCE_HEADERS,
        *DERIVED_COLUMNS,
        *LINE_GROUP_COLUMNS,
        *INTERMEDIATE_COLUMNS,
        "line_no",
    )
)


def add_period_columns(lines: DataFrame, period: Period) -> DataFrame:
    """Add the period's ``report_year`` and ``report_month``, used to derive exhibit names and links."""
    return lines.withColumns(
        {"report_year": F.lit(period.year), "report_month": F.lit(period.first_month)}
    )


def add_exhibit_labels(lines: DataFrame) -> DataFrame:
    """Add ``seq_label`` and ``exhibit_file`` to numbered lines."""
    label = sequence_label(F.col("seq_no"))
    filename = exhibit_filename(
        label, F.col("is_first"), F.col("report_year"), F.col("report_month")
    )
    return lines.withColumns({"seq_label": label, "exhibit_file": filename})


def add_image_links(
    lines: DataFrame, style: LinkStyle = STANDARD_RULES.links
) -> DataFrame:
    """Add 16 link columns: four images, in two stores, in the current and next quarter's folders.

    Only an exhibit's first line has links, so they are built as one array under a single ``is_first`` condition.
    """
    root_cols = {f"_root_{store}": F.lit(root) for store, root in style.roots.items()}
    folders = scan_folders(F.col("report_year"), F.col("report_month"))
    path_cols = root_cols | {
        f"_folder_{quarter}": F.when(F.col("is_first"), folder)
        for quarter, folder in folders.items()
    }
    targets_sql = ", ".join(
        f"(image_{slot} AS image, _root_{store} AS root, _folder_{quarter} AS folder)"
        for store, slot, quarter in schema.LINK_COLUMNS.values()
    )
    links = F.transform(
        F.expr(f"array({targets_sql})"),
        lambda x: hyperlink(x.image, x.root, x.folder, style),
    )
    with_links = lines.withColumns(path_cols).withColumn(
        "_links", F.when(F.col("is_first"), links)
    )
    link_exprs = (
        f"coalesce(_links[{index}], '{schema.PLACEHOLDER}') AS {name}"
        for index, name in enumerate(schema.LINK_COLUMNS)
    )
    return with_links.selectExpr("*", *link_exprs).drop("_links", *path_cols)


def add_review_columns(
    lines: DataFrame, columns: Sequence[str] = tuple(schema.REVIEW_HEADERS)
) -> DataFrame:
    """Append missing review columns as nulls. Existing columns keep their values and positions."""
    existing_cols = {name.lower() for name in lines.columns}
    missing_cols = [name for name in columns if name.lower() not in existing_cols]
    nulls = {dtype: F.lit(None).cast(dtype) for dtype in ("string", schema.MONEY_TYPE)}
    return lines.withColumns(
        {
            name: nulls["string" if name == "notes" else schema.MONEY_TYPE]
            for name in missing_cols
        }
    )


def order_report_columns(
    report: DataFrame, ledger_columns: Sequence[str], *by: str
) -> DataFrame:
    """Order the columns: sequence, ledger columns, amounts, images, links, exhibit name, review columns.

    ``row_id``, ``line_no`` and the ``by`` columns come last; intermediate columns are dropped.
    """
    source_cols = [
        name
        for name in ledger_columns
        if name not in ("inv_ts", *POSITION_COLUMNS, *by)
    ]
    ordered_cols = (
        *schema.SEQUENCE_HEADERS,
        *source_cols,
        *DERIVED_COLUMNS,
        *schema.REVIEW_HEADERS,
        *POSITION_COLUMNS,
        *by,
    )
    existing_cols = set(report.columns)
    return report.selectExpr(
        *(
            schema.quoted(name)
            for name in dict.fromkeys(ordered_cols)
            if name in existing_cols
        )
    )


def get_hidden_columns(
    columns: Sequence[str], ranges: Sequence[tuple[str, str]] = schema.HIDDEN_RANGES
) -> set[str]:
    """Return the columns positioned within a hidden range. A range's endpoints may be in either order.

    A range whose start is missing hides nothing; one whose end is missing hides only its start.
    """
    positions = {name: index for index, name in enumerate(columns)}
    spans = [
        sorted((positions[start], positions.get(end, positions[start])))
        for start, end in ranges
        if start in positions
    ]
    after, before = schema.HIDDEN_BETWEEN
    if after in positions and before in positions:
        spans.append([positions[after] + 1, positions[before] - 1])
    return {name for low, high in spans for name in columns[low : high + 1]}


def drop_hidden_columns(
    report: DataFrame, ranges: Sequence[tuple[str, str]] = schema.HIDDEN_RANGES
) -> DataFrame:
    """Drop the hidden columns to produce the narrow view used by the tax team."""
    return report.drop(*get_hidden_columns(report.columns, ranges))


def format_report_dates(report: DataFrame, formats: Sequence[str] = ()) -> DataFrame:
    """Show the invoice and posting dates like ``10/3/2024 12:00 AM``. What is no date stays as typed."""
    return report.withColumns(
        {
            name: F.coalesce(
                display_date(as_timestamp_ntz(report, name, formats)),
                F.col(name).cast("string"),
            )
            for name in DATE_COLUMNS
            if name in report.columns
        }
    )


def get_display_headers(
    period: Period, rules: AuditRules = STANDARD_RULES
) -> dict[str, str]:
    """Map each standard report column name to its workbook header."""
    quarters = {"cur": period.quarter, "next": period.quarter % 4 + 1}
    link_headers = {
        name: f"{schema.STORE_TITLES[store]} Link to Image {slot} for Q{quarters[quarter]}"
        for name, (store, slot, quarter) in schema.LINK_COLUMNS.items()
    }
    return {
        **schema.SEQUENCE_HEADERS,
        **schema.LEDGER_HEADERS,
        **schema.AMOUNT_HEADERS,
        **schema.IMAGE_HEADERS,
        **link_headers,
        **schema.EXHIBIT_HEADERS,
        **schema.REVIEW_HEADERS,
        **rules.headers,
    }
