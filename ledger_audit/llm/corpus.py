"""Shared helpers for operators on document DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Corpus:
    """A DataFrame wrapper that temporarily aliases all columns except an operator's ``required_cols``.

    This prevents name collisions between the caller's pass-through columns and the operator's internal columns.
    """

    def __init__(self, docs: DataFrame, *required_cols: str):
        names = docs.columns
        if missing := [name for name in required_cols if name not in names]:
            raise ValueError(f"the table lacks the columns {missing}")
        required_indices = {names.index(name) for name in required_cols}
        self._names = {
            name if i in required_indices else f"_carried_{i}": name
            for i, name in enumerate(names)
        }
        self.rows = docs.toDF(*self._names)

    def restore(self, df: DataFrame, *result_cols: str) -> DataFrame:
        """Select the input columns under their original names, followed by ``result_cols``.

        A result column replaces any input column of the same name, regardless of the input column's case.
        """
        cols = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in result_cols
        ]
        return df.select(*cols, *result_cols)


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Return a key that identifies documents and orders them by ``doc_id`` (nulls last), then by text hash.

    Rows with the same id and text have the same key.
    """
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64("text").alias("content"),
    )


def row_hash(df: DataFrame) -> Column:
    """Hash all columns. Each is hashed separately first so that the position of a null affects the result."""
    return F.xxhash64(*(F.xxhash64(F.col(name).cast("string")) for name in df.columns))


def origin() -> Column:
    """Return the row's source partition id, the only salt that can spread exact duplicates across tasks.

    Unlike a random number or a row position, it is stable across task retries.
    """
    return F.spark_partition_id()
