"""Skew-tolerant row numbers, running sums and lag comparisons over groups of any size.

A plain window processes each group in one task, and an unpartitioned window moves all rows to a single task.
This module range-partitions the rows into partitions of roughly equal size, splitting groups if necessary,
and evaluates the window within each partition. The first and last row of every partition determine the
carryover from preceding partitions, which is broadcast back as at most one row per partition.

Range boundaries come from a random sample, so the partitions are checkpointed before being read twice.
Results are globally sorted, both across and within partitions.
"""

from __future__ import annotations

import decimal
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledger_audit.operators.joins import look_up
from ledger_audit.workspace import checkpoint, get_shuffle_partitions, create_literal_df

_SLICE = "_slice"
_OPENS = "_opens"
_CLOSES = "_closes"

# monotonically_increasing_id stores the row offset in this many low bits and the partition ID in the rest.
_ROW_OFFSET_BITS = 33


class PartitionBoundary(NamedTuple):
    """The state of one measure at a partition boundary that splits a group."""

    inherited: Any
    result_before: Any
    value_before: Any
    value_after: Any

    @property
    def value_changes(self) -> bool:
        return self.value_after is None or self.value_before != self.value_after


@dataclass(frozen=True, eq=False)
class Measure(ABC):
    """A window calculation over ``value`` in the current row and the preceding rows of its group."""

    value: Column

    @abstractmethod
    def in_slice(self, window: WindowSpec) -> Column:
        """Return the partition-local result, ignoring rows in preceding partitions."""

    @abstractmethod
    def carry(self, boundary: PartitionBoundary) -> Any:
        """Return the carryover for the group's rows after the boundary."""

    def complete(self, local_result: Column, carryover: Column) -> Column:
        """Return the final result. ``carryover`` is null for groups that start in this partition."""
        return F.coalesce(local_result + carryover, local_result)


class RunningSum(Measure):
    """The cumulative sum of ``value`` including the current row, treating nulls as 0."""

    def in_slice(self, window: WindowSpec) -> Column:
        return _cumulative_sum(F.coalesce(self.value, F.lit(0)), window)

    def carry(self, boundary: PartitionBoundary) -> Any:
        with decimal.localcontext(prec=decimal.MAX_PREC):
            return (boundary.inherited or 0) + boundary.result_before


@dataclass(frozen=True, eq=False)
class RowNumber(RunningSum):
    """The 1-based row number within the group."""

    value: Column = field(default_factory=lambda: F.lit(1))


class Previous(Measure):
    """The previous row's ``value`` (lag); null for the first row of a group."""

    def in_slice(self, window: WindowSpec) -> Column:
        return F.lag(self.value).over(window)

    def carry(self, boundary: PartitionBoundary) -> Any:
        return boundary.value_before

    def complete(self, local_result: Column, carryover: Column) -> Column:
        return F.coalesce(F.when(F.col(_OPENS), carryover), local_result)


class StartsRun(Previous):
    """Whether ``value`` differs from the previous row. Nulls never compare equal, except inside a struct."""

    def in_slice(self, window: WindowSpec) -> Column:
        return ~(F.lag(self.value).over(window) == self.value).eqNullSafe(True)

    def carry(self, boundary: PartitionBoundary) -> bool:
        return boundary.value_changes


class RunNumber(Measure):
    """The 1-based index of the current run of consecutive rows with equal ``value``."""

    def in_slice(self, window: WindowSpec) -> Column:
        return _cumulative_sum(
            StartsRun(self.value).in_slice(window).cast("int"), window
        )

    def carry(self, boundary: PartitionBoundary) -> int:
        double_counted = 0 if boundary.value_changes else 1
        return (boundary.inherited or 0) + boundary.result_before - double_counted


def _cumulative_sum(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def with_running_measures(
    df: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, computed in ``order_by`` order within each ``by`` group.

    ``order_by`` must be unique within a group, because a partition boundary can fall between any two rows.
    """
    window = Window.partitionBy(_SLICE, *by).orderBy(*order_by)
    partition_id = F.col(_SLICE)
    boundary_flags = {
        _OPENS: F.lag(partition_id).over(window).isNull(),
        _CLOSES: F.lead(partition_id).over(window).isNull(),
    }
    partitioned_df = checkpoint(
        df.repartitionByRange(*by, *order_by)
        .withColumn(_SLICE, F.spark_partition_id())
        .repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE)
        .withColumns(
            {name: measure.in_slice(window) for name, measure in measures.items()}
            | boundary_flags
        )
    )
    carryovers = list(
        _compute_carryovers(
            _collect_partition_bounds(partitioned_df, by, measures), by, measures
        )
    )
    if not carryovers:
        return partitioned_df.drop(_SLICE, *boundary_flags)
    carryover_cols = {name: f"_carried_{name}" for name in measures}
    carryover_df = create_literal_df(
        df.sparkSession,
        carryovers,
        partitioned_df.select(_SLICE, *by, *measures).schema,
    )
    joined_df = look_up(
        partitioned_df,
        F.broadcast(carryover_df.withColumnsRenamed(carryover_cols)),
        [_SLICE, *by],
    )
    final_exprs = {
        name: measure.complete(F.col(name), F.col(carryover_cols[name]))
        for name, measure in measures.items()
    }
    return joined_df.withColumns(final_exprs).drop(
        _SLICE, *boundary_flags, *carryover_cols.values()
    )


def _collect_partition_bounds(
    partitioned_df: DataFrame, by: Sequence[str], measures: Mapping[str, Measure]
) -> list[dict]:
    """Collect the group key, results and values of each partition's ``first`` and ``last`` row, in partition order."""
    value_cols = [
        measure.value.alias(f"_value_{name}") for name, measure in measures.items()
    ]
    row_struct = F.struct(*by, *measures, *value_cols)
    is_first, is_last = F.col(_OPENS), F.col(_CLOSES)
    bounds_df = (
        partitioned_df.filter(is_first | is_last)
        .groupBy(_SLICE)
        .agg(
            F.min(F.when(is_first, row_struct)).alias("first"),
            F.max(F.when(is_last, row_struct)).alias("last"),
        )
    )
    return sorted(bounds_df.toArrow().to_pylist(), key=lambda row: row[_SLICE])


def _compute_carryovers(
    bounds: list[dict], by: Sequence[str], measures: Mapping[str, Measure]
) -> Iterator[dict]:
    """Yield one carryover row for each partition that continues a group from the previous partition."""
    carryover: dict = {}
    for previous, current in pairwise(bounds):
        last_row, first_row = previous["last"], current["first"]
        if any(last_row[key] != first_row[key] for key in by):
            carryover = {}
            continue
        prev_carryover = (
            carryover
            if all(previous["first"][key] == last_row[key] for key in by)
            else {}
        )
        carryover = {
            name: measure.carry(
                PartitionBoundary(
                    prev_carryover.get(name),
                    last_row[name],
                    last_row[f"_value_{name}"],
                    first_row[f"_value_{name}"],
                )
            )
            for name, measure in measures.items()
        }
        yield {_SLICE: current[_SLICE]} | {
            key: first_row[key] for key in by
        } | carryover


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Sort globally and add consecutive 1-based row numbers, using a single shuffle and no window.

    ``materialize`` persists the sorted rows. A checkpoint preserves their order; a table uses less storage.
    """
    indexed_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(output_col, F.monotonically_increasing_id())
    ).withColumn(_SLICE, F.shiftright(output_col, _ROW_OFFSET_BITS))
    partition_sizes = sorted(indexed_df.groupBy(_SLICE).count().collect())
    starts = accumulate((size for _, size in partition_sizes), initial=1)
    offsets_df = create_literal_df(
        df.sparkSession,
        (
            {_SLICE: partition_id, "_shift": start - (partition_id << _ROW_OFFSET_BITS)}
            for (partition_id, _), start in zip(partition_sizes, starts)
        ),
        f"{_SLICE} long, _shift long",
    )
    joined_df = look_up(indexed_df, F.broadcast(offsets_df), [_SLICE])
    return joined_df.withColumn(output_col, F.col(output_col) + F.col("_shift")).drop(
        _SLICE, "_shift"
    )
