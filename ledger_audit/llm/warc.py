"""Write web pages as WARC archives, and read archives of any size in parallel.

A task that starts mid-file cannot tell whether the first apparent record is a real one, because a payload may
embed entire archives. The reader therefore verifies the chain of record boundaries first:

1. Each file *split* is scanned for candidate records and their successors, which are followed to the offset
   where each candidate's chain exits the split.
2. Spark follows these pointers from the start of each file using pointer doubling, which finds the offset
   where the real chain enters each split.
3. Each split is read from its entry offset. Candidates that are not on the chain are never read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.corpus import Corpus, origin
from ledger_audit.llm.task_files import (
    open_file,
    new_run_folder,
    task_file_uri,
    whole_file,
)
from ledger_audit.llm.warc_format import GZIP_WBITS, RECORD_END, Archive
from ledger_audit.operators.joins import look_up, look_up_stored
from ledger_audit.sources.published import publish_table
from ledger_audit.workspace import stage

SPLIT_BYTES = 4 << 20
_TASK_BYTES = 128 << 20
_BATCH_BYTES = 4 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_EPOCH = datetime.fromtimestamp(0, UTC)

# The two Base32 alphabets from RFC 4648. Crawlers write digests in the first, and Spark's conv expects the second.
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BASE32_HEX = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    compress: bool = True,
    captured_at: datetime = _EPOCH,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``), replacing any previous run's archives.

    Returns a manifest with each file's ``uri`` and ``size``, which is also published at ``path``. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a ``response``,
    and the rest are ``revisit`` records that refer to it. Smaller payloads are always written as responses.

    - Null html becomes an empty payload, and long payloads are not truncated. A null or empty URL is written as
      ``about:blank``; spaces and control characters in URLs are percent-encoded.
    - A null id is omitted from its record and ranks below all other ids. Rows that tie for the largest id,
      including duplicate rows, are all written as responses.
    - Empty input produces no files. Other columns are not read.
    """
    run_dir = new_run_folder(pages.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            uri = task_file_uri(run_dir, ".warc.gz" if compress else ".warc")
            size = 0
            with whole_file(uri) as stream:
                for record in (
                    value.as_buffer()
                    for batch in chain([first_batch], batches)
                    for value in batch["record"]
                ):
                    size += stream.write(
                        zlib.compress(record, zlib.Z_BEST_SPEED, GZIP_WBITS)
                        if compress
                        else record
                    )
            yield pa.record_batch({"uri": [uri], "size": [size]})

    df = Corpus(pages, "page_id", "url", "html").rows
    captures = df.select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    )
    captures = _with_originals(
        captures.withColumn("digest", F.sha1("payload")), min_revisit_bytes
    )
    records = captures.select(_build_record(captured_at).alias("record"))
    return publish_table(
        records.mapInArrow(write_partition, "uri string, size long"), path
    )


def _with_originals(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the id of the page that each capture duplicates, or null for non-revisits."""
    eligible = captures.filter(F.length("payload") >= min_revisit_bytes)
    digest_groups = eligible.groupBy("digest").agg(
        F.max("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = stage(
        digest_groups.filter("copies > 1").drop("copies"), "original-pages"
    )
    joined = look_up_stored(
        captures, originals, ["digest"], spread_by=["page_id", origin()]
    )
    return joined.withColumn("original", F.nullif("original", "page_id"))


def _build_record(captured_at: datetime) -> Column:
    page_id = F.col("page_id")
    original_id = F.col("original")
    is_revisit = original_id.isNotNull()
    http_header = _build_header(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": "text/html; charset=utf-8",
            "Content-Length": F.length("payload"),
        },
    )
    payload = F.when(is_revisit, b"").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.coalesce(page_id.cast("string"), "url")),
        "WARC-Date": f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": _target_uri(F.col("url")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id.cast("string"))),
        "Page-ID": page_id,
        "Refers-To-Page-ID": original_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.length(http_header) + F.length(payload),
    }
    return F.concat(
        _build_header("WARC/1.1", fields), http_header, payload, F.lit(RECORD_END)
    )


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header block, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(start_line), *lines, F.lit("\r\n")).cast("binary")


def _record_id(page_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can derive the record id of its original."""
    md5_hex = F.md5(F.concat_ws(" ", page_key, "digest"))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    def percent_encode(character: Column) -> Column:
        return F.when(
            character <= " ", F.format_string("%%%02X", F.ascii(character))
        ).otherwise(character)

    encoded_url = F.when(
        url.rlike(r"[\x00-\x20]"),
        F.array_join(F.transform(F.split(url, ""), percent_encode), ""),
    ).otherwise(url)
    return F.when(url != "", encoded_url).otherwise("about:blank")


def list_archives(spark: SparkSession, *paths: str) -> DataFrame:
    """Return the ``uri`` and ``size`` of every ``.warc`` and ``.warc.gz`` file found recursively in ``paths``."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    uri = F.regexp_replace("_metadata.file_path", r"\As3[an]:", "s3:")
    return reader.load(list(paths)).select(
        uri.alias("uri"), F.col("length").alias("size")
    )


def read_warc(
    files: DataFrame, split_bytes: int = SPLIT_BYTES, allow_damage: bool = False
) -> DataFrame:
    """Read one row per WARC record from ``files``, as returned by :func:`write_warc` or :func:`list_archives`.

    The columns are ``uri``, ``offset``, ``record_type``, ``page_id``, ``url``, ``refers_to``, ``payload``,
    ``payload_bytes``, ``payload_digest`` and all header ``fields`` as text. Size and SHA-1 are computed from
    the payload. Revisits have no payload, so they use the original's values as declared in their headers. Digests
    are normalized to lowercase hex even if the archive uses Base32, so revisits can be joined to their originals.

    The record chain must reach the end of each file. With ``allow_damage``, a corrupt or truncated file returns
    the records before the first invalid one. ``split_bytes`` does not affect results, and empty files return no rows.
    """
    last_split_index = F.expr(f"(size - 1) div {split_bytes}")
    files = files.select("uri", "size").filter("size > 0").distinct()
    num_splits, max_split_index = files.agg(
        F.sum(last_split_index + 1), F.max(last_split_index)
    ).first()
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        num_splits or 1,
        max(2 * parallelism, (num_splits or 0) * split_bytes // _TASK_BYTES),
    )

    splits = files.select(
        "uri",
        F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(split_bytes))).alias(
            "offset"
        ),
    )
    candidates = splits.repartition(num_partitions).mapInArrow(
        lambda batches: _find_candidate_offsets(batches, split_bytes),
        "uri string, offset long, successor long, exit long",
    )
    entry_offsets = _resolve_split_offsets(
        files, stage(candidates, "warc-candidates"), (max_split_index or 0).bit_length()
    )
    records = entry_offsets.repartition(num_partitions).mapInArrow(
        lambda batches: _batch_records(
            _read_records(batches, split_bytes, allow_damage)
        ),
        "uri string, offset long, fields string, http string, payload binary",
    )
    return _parse_records(records)


def _iter_split_ranges(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[tuple[str, Archive, int, int]]:
    """Yield each row's ``uri``, its open archive, and the byte range from ``offset`` to the end of its split."""
    for batch in batches:
        for uri, offset in zip(batch["uri"].to_pylist(), batch["offset"].to_pylist()):
            with open_file(uri) as file:
                yield uri, Archive(file), offset, min(
                    (offset // split_bytes + 1) * split_bytes, file.size()
                )


def _find_candidate_offsets(
    batches: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield candidate record offsets per split. ``exit`` is null if a chain breaks within the split or ends at EOF."""
    for uri, archive, start, stop in _iter_split_ranges(batches, split_bytes):
        offsets, successors = np.fromiter(
            archive.candidates(start, stop), (np.int64, 2)
        ).T
        if not len(offsets):
            continue
        tail_indices = np.where(
            np.isin(successors, offsets),
            np.searchsorted(offsets, successors),
            np.arange(len(offsets)),
        )
        for _ in range(len(offsets).bit_length()):
            tail_indices = tail_indices[tail_indices]
        chain_ends = successors[tail_indices]
        exit_offsets = pa.array(
            chain_ends, mask=(chain_ends < stop) | (chain_ends == archive.size)
        )
        yield pa.record_batch(
            {
                "uri": [uri] * len(offsets),
                "offset": offsets,
                "successor": successors,
                "exit": exit_offsets,
            }
        )


def _resolve_split_offsets(
    files: DataFrame, candidates: DataFrame, num_iterations: int
) -> DataFrame:
    """Use pointer doubling to find where the record chain from the start of each file enters each split."""
    join_keys = ["uri", "offset"]
    reachable = files.select("uri", F.lit(0).cast("long").alias("offset"))
    exit_pointers = candidates.filter("exit IS NOT NULL").select(*join_keys, "exit")
    jump_targets = reachable.union(exit_pointers.select("uri", "exit")).distinct()
    jumps = exit_pointers.join(jump_targets, join_keys, "left_semi")
    for _ in range(num_iterations):
        jumps = stage(jumps, "warc-jumps")
        reachable = stage(
            reachable.union(reachable.join(jumps, join_keys).select("uri", "exit")),
            "warc-entries",
        )
        next_jumps = jumps.selectExpr("uri", "offset AS exit", "exit AS further")
        jumps = look_up(jumps, next_jumps, ["uri", "exit"], "inner").selectExpr(
            *join_keys, "further AS exit"
        )
    return reachable


def _read_records(
    entry_offsets: Iterable[pa.RecordBatch], split_bytes: int, allow_damage: bool
) -> Iterator[dict]:
    for uri, archive, offset, stop in _iter_split_ranges(entry_offsets, split_bytes):
        while offset < stop and (record := archive.record(offset)):
            http_header, payload = b"", record.block
            if b"content-type:application/http" in record.fields.lower().replace(
                b" ", b""
            ):
                http_header, _, payload = payload.partition(b"\r\n\r\n")
            headers = {
                "fields": record.fields.decode(errors="replace"),
                "http": http_header.decode(errors="replace"),
            }
            yield {"uri": uri, "offset": offset, **headers, "payload": payload}
            offset = record.successor
        if offset < stop and not allow_damage:
            raise ValueError(f"{uri} has no whole WARC record at offset {offset}")


def _batch_records(records: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffer_size = [], 0
    for record in records:
        buffer.append(record)
        buffer_size += len(record["fields"]) + len(record["payload"])
        if buffer_size >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _normalize_digest(digest: Column) -> Column:
    """Convert a hex or Base32 SHA-1 digest to lowercase hex. Other values are returned unchanged."""
    base32hex = F.translate(F.upper(digest), _BASE32, _BASE32_HEX)
    hex_chunks = (
        F.lpad(F.conv(F.substring(base32hex, start, 8), 32, 16), 10, "0")
        for start in range(1, 32, 8)
    )
    hex_digest = F.when(digest.rlike("^[A-Za-z2-7]{32}$"), F.concat(*hex_chunks)).when(
        F.length(digest) == 40, digest
    )
    return F.coalesce(F.lower(hex_digest), digest)


def _parse_records(records: DataFrame) -> DataFrame:
    def extract_field(name: str, header_col: str = "fields") -> Column:
        return F.trim(
            F.regexp_substr(header_col, F.lit(rf"(?i)(?<=\n{name}:)[^\r\n]+"))
        )

    typed_records = records.withColumn("record_type", extract_field("WARC-Type"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    declared_size = extract_field("Content-Length", "http").try_cast("long")
    declared_digest = _normalize_digest(
        F.regexp_replace(extract_field("WARC-Payload-Digest"), r"(?i)\Asha1:", "")
    )
    return typed_records.select(
        "uri",
        "offset",
        "record_type",
        extract_field("Page-ID").try_cast("long").alias("page_id"),
        extract_field("WARC-Target-URI").alias("url"),
        extract_field("Refers-To-Page-ID").try_cast("long").alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        F.when(is_revisit, declared_size)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "fields",
    )
