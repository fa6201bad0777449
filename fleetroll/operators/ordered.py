"""Ordered window functions for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    greatest,
    isnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from fleetroll.operators.aggregates import count_occurrences
from fleetroll.operators.joins import join_on, left_join
from fleetroll.workspace import materialize

_SLICE = "_slice"


@dataclass(frozen=True)
class RangePartitionedWindow:
    """Window functions over rows split into evenly sized range partitions (slices) by (keys, order).

    Each window is evaluated within a partition. Contributions from a group's other partitions are aggregated
    to one row per partition and joined back. Only groups that span a partition boundary have these carry-over
    rows, so there are fewer of them than partitions and they are safe to broadcast.
    """

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> RangePartitionedWindow:
        """Range-partition ``df``, which must be unique on (keys, order). The order is ascending, with nulls first.

        Partition boundaries are sampled, so the result is materialized to keep them consistent in later steps.
        """
        partitioned = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(materialize(partitioned), tuple(keys), tuple(order))

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    def where(self, condition: Column) -> RangePartitionedWindow:
        """Filter the rows that later steps operate on."""
        return replace(self, sliced=self.sliced.where(condition))

    def stored(self) -> RangePartitionedWindow:
        """Materialize the intermediate result. Long chains need this because every step reads its input twice."""
        return replace(self, sliced=materialize(self.sliced))

    def numbered(self, output_col: str) -> RangePartitionedWindow:
        """Add a 1-based row number within each group."""
        return self.running_sums({output_col: lit(1)})

    def running_sums(self, exprs: Mapping[str, Column]) -> RangePartitionedWindow:
        """Add a per-group cumulative sum, including the current row, for each named non-null expression."""
        carry_cols = {name: f"_carried_{name}" for name in exprs}
        partition_sums = self._per_slice(
            *(F.sum(expr).alias(carry_cols[name]) for name, expr in exprs.items())
        )
        preceding_window = self._other_slices(asc)
        offsets = partition_sums.withColumns(
            {
                column: F.sum(column).over(preceding_window)
                for column in carry_cols.values()
            }
        )
        running_window = self._own_slice(asc).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sums = {
            name: F.sum(expr).over(running_window) + zeroifnull(carry_cols[name])
            for name, expr in exprs.items()
        }
        return self._combined(offsets, list(carry_cols.values()), sums)

    def previous(self, output_col: str, value: Column) -> RangePartitionedWindow:
        """Add the last non-null ``value`` before the current row. For a plain lag, pass a struct."""
        return self._nearest(output_col, value, asc, max_by)

    def following(self, output_col: str, value: Column) -> RangePartitionedWindow:
        """Add the first non-null ``value`` after the current row. For a plain lead, pass a struct."""
        return self._nearest(output_col, value, desc, min_by)

    def nearby(
        self, output_col: str, count_col: str, value: Column, margin: int
    ) -> RangePartitionedWindow:
        """Add the group's running count of non-null values, including the current row, and the surrounding values.

        Values are numbered from 1. ``output_col`` lists (number, value) for numbers within ``margin`` of the running
        count in ``count_col``. Each partition is padded with only the rows it needs from across its boundaries.
        """
        offset = zeroifnull(F.sum("_own").over(self._other_slices(asc)))
        counts = self._per_slice(count(value).alias("_own")).withColumn(
            "_earlier", offset
        )
        spans_partitions = count("*").over(Window.partitionBy(*self.keys)) > 1
        ranges = broadcast(
            materialize(
                counts.withColumn("_is_cut", spans_partitions)
                .where("_is_cut")
                .drop("_is_cut")
            )
        )
        overlap = self._beyond_cuts(ranges, value, margin).withColumn(
            "_borrowed", lit(True)
        )
        padded = left_join(
            self.sliced.unionByName(overlap, allowMissingColumns=True),
            ranges,
            [*self.keys, _SLICE],
        )

        running_window = self._own_slice(asc).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        count_before_overlap = greatest(col("_earlier") - margin, lit(0))
        counted = padded.withColumn(
            count_col, count(value).over(running_window) + count_before_overlap
        )
        sliding_window = (
            Window.partitionBy(*self.keys, _SLICE)
            .orderBy(count_col)
            .rangeBetween(-margin, margin)
        )
        entry = when(
            value.isNotNull(),
            struct(col(count_col).alias("number"), value.alias("value")),
        )
        collected = counted.withColumn(
            output_col, collect_list(entry).over(sliding_window)
        ).where(isnull("_borrowed"))
        return replace(self, sliced=collected.drop("_borrowed", "_own", "_earlier"))

    def _beyond_cuts(self, ranges: DataFrame, value: Column, margin: int) -> DataFrame:
        """Copy the ``margin`` non-null rows before and after each partition, for groups that span partitions."""
        offset = col("_earlier")
        value_count = col("_own")
        local_rank = col("_step")
        non_null = join_on(
            self.sliced.where(value.isNotNull()), ranges, [*self.keys, _SLICE]
        )
        heads, tails = (
            non_null.withColumn(
                "_step", row_number().over(self._own_slice(direction))
            ).where(local_rank <= margin)
            for direction in (asc, desc)
        )
        tails = tails.withColumn("_step", value_count + 1 - local_rank).where(
            local_rank > margin
        )
        boundary_rows = heads.unionByName(tails).withColumn(
            "_number", offset + local_rank
        )
        overlap_ranks = concat(
            *(
                sequence(start + 1, start + margin)
                for start in (offset - margin, offset + value_count)
            )
        )
        overlap_keys = ranges.select(
            *self.keys, _SLICE, explode(overlap_ranks).alias("_number")
        )
        return join_on(overlap_keys, boundary_rows, [*self.keys, "_number"]).select(
            *self.sliced.columns
        )

    def _nearest(
        self,
        output_col: str,
        value: Column,
        direction: Callable[[str], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> RangePartitionedWindow:
        sort_key = when(value.isNotNull(), struct(*self.order))
        boundary_values = self._per_slice(
            boundary_agg(value, sort_key).alias("_carried")
        )
        carry_df = boundary_values.withColumn(
            "_carried",
            last("_carried", ignorenulls=True).over(self._other_slices(direction)),
        )
        preceding_window = self._own_slice(direction).rowsBetween(
            Window.unboundedPreceding, -1
        )
        nearest = coalesce(
            last(value, ignorenulls=True).over(preceding_window), "_carried"
        )
        return self._combined(carry_df, ["_carried"], {output_col: nearest})

    def _per_slice(self, *aggregates: Column) -> DataFrame:
        return self.sliced.groupBy(*self.keys, _SLICE).agg(*aggregates)

    def _own_slice(self, direction: Callable[[str], Column]) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE).orderBy(
            *map(direction, self.order)
        )

    def _other_slices(self, direction: Callable[[str], Column]) -> WindowSpec:
        window = Window.partitionBy(*self.keys).orderBy(direction(_SLICE))
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _combined(
        self, carry_df: DataFrame, carry_cols: list[str], results: Mapping[str, Column]
    ) -> RangePartitionedWindow:
        broadcast_carry = broadcast(carry_df.where(col(carry_cols[0]).isNotNull()))
        joined = left_join(self.sliced, broadcast_carry, [*self.keys, _SLICE])
        return replace(self, sliced=joined.withColumns(results).drop(*carry_cols))


def exact_order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    rank_funcs: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Compute exact order statistics of a non-null column, one row per key.

    Each function in ``rank_funcs`` maps the group's row count to a 1-based rank, which is rounded up.
    The corresponding output column holds the value at that rank in ascending order.
    """
    value_counts = RangePartitionedWindow.of(
        count_occurrences(df.select(*keys, column)), keys, [column]
    )
    group_sizes = value_counts.rows.groupBy(*keys).agg(F.sum("copies").alias("_size"))
    ranked = join_on(
        value_counts.running_sums({"_last_place": col("copies")}).rows,
        group_sizes,
        keys,
    )
    return ranked.groupBy(*keys).agg(
        *(
            F.min(
                when(col("_last_place") >= rank_func(col("_size")), col(column))
            ).alias(name)
            for name, rank_func in rank_funcs.items()
        )
    )


def order_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report for publication, ascending by ``keys`` with nulls last."""
    return report.orderBy(*(asc_nulls_last(key) for key in keys))
