"""Read and write token ids for training as memory-mappable Arrow IPC files.

Documents are concatenated in ``doc_id`` order, each followed by an EOS token, and packed into fixed-length
sequences. Each row of a file holds one sequence:

- ``input_ids``: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary requires them;
- ``attention_mask``: a fixed-size list of booleans, false only for the padding in a file's last sequence;
- ``documents``: the ``doc_id``, file-relative ``start`` and ``n_tokens`` of each document starting in the sequence.

Every batch in a file except the last has the same row count, so any sequence can be located directly from the
file footer. Documents never span files.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_audit.llm.batches import iter_text_chunks
from ledger_audit.llm.corpus import Corpus, document_key, origin, text_or_empty
from ledger_audit.llm.task_files import (
    open_file,
    new_run_folder,
    task_file_uri,
    whole_file,
)
from ledger_audit.llm.tokenizing import Encoder, Vocabulary
from ledger_audit.sources.published import PublishedTable, publish_table
from ledger_audit.workspace import create_literal_df

_DOCUMENT = pa.struct(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())]
)
_FILE = "uri string, n_documents long, n_sequences long, n_tokens long"
_MIN_BALLAST_BYTES = 256

# (concatenated token ids, document ids, token count per document)
_EncodedDocuments = tuple[np.ndarray, pa.Array, np.ndarray]


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    sequence_length: int = 2048,
    sequences_per_batch: int = 256,
    text_bytes_per_file: int = 64 << 20,
) -> DataFrame:
    """Tokenize and write the documents, replacing any previous run's output, and return the file manifest.

    The manifest holds each file's ``uri``, its counts, and its corpus-wide ``first_sequence`` and ``first_token``
    offsets. Each task writes one file from about ``text_bytes_per_file`` of text: up to twice that for long
    texts, and less if cores would otherwise be idle. Larger tasks see more repeated words, which improves the
    encoder's cache hit rate.

    - Null or empty text produces only the EOS token. Long texts span as many sequences as needed.
    - Null ids sort last. Rows with duplicate ids are all written, in an order determined by their text.
    - Empty input produces no files. Only the ``doc_id`` and ``text`` columns are read.
    """
    if (
        min(sequence_length, sequences_per_batch, text_bytes_per_file) < 1
        or not 0 <= eos_id < 1 << 32
    ):
        raise ValueError("lengths must be positive, and the end id must fit 32 bits")
    spark = docs.sparkSession
    run_dir = new_run_folder(spark, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            doc_batches = (
                batch.filter(batch["is_document"])
                for batch in chain([first_batch], batches)
            )
            documents = _encode_documents(doc_batches, vocabulary.encoder(), eos_id)
            yield _write_file(
                task_file_uri(run_dir, ".arrow"),
                _pack_sequences(documents, sequence_length, sequences_per_batch),
            )

    df = Corpus(docs, "doc_id", "text").rows.select(
        F.col("doc_id").cast("long"), "text"
    )
    files = (
        _range_partition_by_size(df, text_bytes_per_file)
        .mapInArrow(write_partition, _FILE)
        .toArrow()
        .sort_by("uri")
        .to_pylist()
    )
    manifest = create_literal_df(
        spark, _with_offsets(files), f"{_FILE}, first_sequence long, first_token long"
    )
    return publish_table(manifest.coalesce(1), path)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents at ``path`` as ``doc_id``, corpus-wide ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers and includes the EOS token.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_info in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenFile(file_info["uri"]) as token_file:
                yield from _unpack_documents(
                    token_file.batches(), file_info["first_token"]
                )

    manifest = PublishedTable(spark, path).read()
    repartitioned = manifest.repartition(max(1, manifest.count()))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for the sequences in one token file, for use in training jobs."""

    def __init__(self, uri: str):
        self._source = open_file(uri)
        self._reader = pa.ipc.open_file(self._source)
        self._batch_rows = self._reader.get_batch(0).num_rows
        last_batch_index = self._reader.num_record_batches - 1
        self._rows = (
            last_batch_index * self._batch_rows
            + self._reader.get_batch(last_batch_index).num_rows
        )

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        return self._rows

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask. For local files, both are views of the memory map."""
        batch_index, row_index = divmod(range(self._rows)[index], self._batch_rows)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def batches(self) -> Iterator[pa.RecordBatch]:
        return map(self._reader.get_batch, range(self._reader.num_record_batches))


def _range_partition_by_size(df: DataFrame, partition_bytes: int) -> DataFrame:
    """Range-partition and sort the rows so that each partition holds a similar amount of text.

    Spark picks range boundaries by row count, so each text is weighted with one empty placeholder row per multiple
    of the mean text size. This at most doubles the row count. Placeholder rows have ``is_document`` set to false.
    """
    text_bytes = F.octet_length(text_or_empty())
    total_bytes, mean_bytes = df.agg(
        F.zeroifnull(F.sum(text_bytes)), F.zeroifnull(F.avg(text_bytes))
    ).first()
    num_partitions = max(
        math.ceil(total_bytes / partition_bytes),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    placeholders = F.array_repeat(
        F.lit(False), (text_bytes / max(mean_bytes, _MIN_BALLAST_BYTES)).cast("int")
    )
    keyed = df.withColumns({"key": document_key(), "origin": origin()})
    weighted = keyed.withColumn(
        "is_document", F.explode(F.array_prepend(placeholders, True))
    )
    weighted = weighted.withColumn("text", F.when(F.col("is_document"), F.col("text")))
    return (
        weighted.repartitionByRange(num_partitions, "key", "origin")
        .sortWithinPartitions("key")
        .drop("key", "origin")
    )


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, eos_id: int
) -> Iterator[_EncodedDocuments]:
    dtype = np.uint16 if max(encoder.size - 1, eos_id) < 1 << 16 else np.uint32
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in iter_text_chunks(batch["text"]):
            ids, lengths = encoder.encode(texts)
            yield np.insert(ids.astype(dtype), np.cumsum(lengths), eos_id), doc_ids[
                : len(texts)
            ], lengths + 1
            doc_ids = doc_ids[len(texts) :]


def _pack_sequences(
    documents: Iterable[_EncodedDocuments],
    sequence_length: int,
    sequences_per_batch: int,
) -> Iterator[pa.RecordBatch]:
    batch_tokens = sequence_length * sequences_per_batch
    buffer = np.empty(0, np.uint16)
    doc_index = pa.array([], _DOCUMENT)
    offset = 0
    for ids, doc_ids, lengths in documents:
        starts = offset + len(buffer) + np.cumsum(lengths) - lengths
        doc_index = pa.concat_arrays(
            [
                doc_index,
                pa.StructArray.from_arrays(
                    [doc_ids, starts, lengths], fields=_DOCUMENT
                ),
            ]
        )
        buffer = np.append(buffer, ids)
        while len(buffer) >= batch_tokens:
            batch = _to_sequence_batch(
                buffer[:batch_tokens], doc_index, offset, sequence_length
            )
            buffer = buffer[batch_tokens:]
            doc_index = doc_index[len(batch["documents"].values) :]
            offset = offset + batch_tokens
            yield batch
    if len(buffer):
        yield _to_sequence_batch(buffer, doc_index, offset, sequence_length)


def _to_sequence_batch(
    ids: np.ndarray, doc_index: pa.StructArray, first_token: int, sequence_length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % sequence_length))
    doc_offsets = np.searchsorted(
        doc_index.field("start").to_numpy(),
        first_token + np.arange(0, len(padded) + 1, sequence_length),
    )
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(
                pa.array(padded), sequence_length
            ),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), sequence_length
            ),
            "documents": pa.ListArray.from_arrays(
                doc_offsets.astype(np.int32), doc_index[: doc_offsets[-1]]
            ),
        }
    )


def _write_file(uri: str, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    first_batch = next(batches)
    file_info = {"uri": uri, "n_documents": 0, "n_sequences": 0, "n_tokens": 0}
    with whole_file(uri) as stream, pa.ipc.new_file(
        stream, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            file_info["n_documents"] += len(batch["documents"].values)
            file_info["n_sequences"] += batch.num_rows
            file_info["n_tokens"] += batch["attention_mask"].values.true_count
    return pa.RecordBatch.from_pylist([file_info])


def _with_offsets(files: Iterable[dict]) -> Iterator[dict]:
    sequence_offset = token_offset = 0
    for file_info in files:
        yield file_info | {
            "first_sequence": sequence_offset,
            "first_token": token_offset,
        }
        sequence_offset = sequence_offset + file_info["n_sequences"]
        token_offset = token_offset + file_info["n_tokens"]


def _unpack_documents(
    batches: Iterable[pa.RecordBatch], first_token: int
) -> Iterator[pa.RecordBatch]:
    """Reassemble documents from packed sequences, yielding the documents completed by each batch."""
    buffer = np.empty(0, "<u4")
    doc_index = pa.array([], _DOCUMENT)
    for batch in batches:
        buffer = np.append(
            buffer,
            batch["input_ids"].values.filter(batch["attention_mask"].values).to_numpy(),
        )
        doc_index = pa.concat_arrays([doc_index, batch["documents"].values])
        ends = np.cumsum(doc_index.field("n_tokens").to_numpy())
        if num_complete := int(np.searchsorted(ends, len(buffer), side="right")):
            doc_ids, starts, lengths = doc_index[:num_complete].flatten()
            offsets = np.append(0, ends[:num_complete] * buffer.itemsize).astype(
                np.int32
            )
            ids = pa.Array.from_buffers(
                pa.binary(),
                num_complete,
                [None, pa.py_buffer(offsets), pa.py_buffer(buffer)],
            )
            starts = starts.to_numpy() + first_token
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": starts, "n_tokens": lengths, "ids": ids}
            )
            buffer = buffer[ends[num_complete - 1] :]
            doc_index = doc_index[num_complete:]
