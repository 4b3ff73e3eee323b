"""Compute control totals for report workbooks by reading back the written files.

Parsing every cell would take several times as long as the write. Because this library generates the sheet XML,
tasks can extract only the required columns, which Spark then aggregates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_audit.schema import MONEY_SUM_TYPE
from ledger_audit.sources import xlsx_reader, xlsx_writer
from ledger_audit.sources.files import Location
from ledger_audit.sources.workbook_sink import task_count

_BLOCK_BYTES = 1 << 22
_BLOCKS = (
    "report_id string, file_name string, part int, first_line array<string>, line_count long, "
    "link_count long, seq_nos array<string>, amounts array<string>"
)


def compute_workbook_totals(
    written_files: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Return control totals per ``report_id`` for the workbooks written to ``folder`` with the given columns."""
    block_sum = (
        "aggregate(amounts, 0::decimal(38,6), (sum, text) -> sum + text::decimal(37,6))"
    )
    return (
        _read_blocks(written_files, folder, columns)
        .groupBy("report_id", "file_name")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.expr("zeroifnull(max(array_max(seq_nos::array<long>)))").alias(
                "exhibit_count"
            ),
            F.sum(F.expr(block_sum)).cast(MONEY_SUM_TYPE).alias("amount"),
            F.sum("link_count").alias("link_count"),
            F.min_by(F.get("first_line", columns.index("invoice_no")), "part").alias(
                "top_invoice_no"
            ),
        )
    )


def _read_blocks(
    written_files: DataFrame, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Scan the sheet XML in blocks of a few thousand rows, returning one row per block."""
    uri = Location(written_files.sparkSession, folder).uri()
    block_schema = StructType.fromDDL(_BLOCKS)
    arrow_schema = to_arrow_schema(block_schema)
    letters = {
        name: xlsx_writer.column_letters(number)
        for number, name in enumerate(columns, start=1)
    }
    patterns = [
        rf'<c r="{letters.get(name, "")}\d+"><v>([^<]*)'.encode()
        for name in ("seq_no", "first_amt")
    ]

    def parse_blocks(content: bytes) -> Iterator[tuple]:
        workbook = xlsx_reader.Workbook(content, null_texts=())
        ((_, sheet_path),) = workbook.sheets
        first_line = next(
            (cells for cells, _ in islice(workbook.rows(sheet_path), 1, 2)), None
        )
        remainder = b""
        with workbook.archive.open(sheet_path) as stream:
            while chunk := stream.read(_BLOCK_BYTES):
                xml, _, remainder = (remainder + chunk).rpartition(b"</row>")
                line_count = xml.count(b"<row ") - xml.count(b'<row r="1">')
                yield first_line, line_count, xml.count(b"<f>"), *(
                    re.findall(pattern, xml) for pattern in patterns
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for file in (file for batch in batches for file in batch.to_pylist()):
            with filesystem.open_input_file(f"{root}/{file['part_name']}") as stream:
                for block in parse_blocks(stream.read()):
                    row = (file["report_id"], file["file_name"], file["part"], *block)
                    yield pa.record_batch([[value] for value in row], arrow_schema)

    return written_files.repartition(task_count(written_files), "part_name").mapInArrow(
        read_partition, block_schema
    )
