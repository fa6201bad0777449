"""Distributed recursive Voronoi partitioning for the metric-space join.

If a region's home rows fit in one task, the join completes locally, with the probe rows processed in chunks. A larger
region is split once: its rows are distributed across chunks, each with a copy of the pivots, and its cells become the
regions of the next level. Only keys are checkpointed between levels; shingle sets are joined back in where needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetroll.llm.arrays import (
    find_run_offsets,
    split_batches_by_bytes,
    align_batches_to_groups,
)
from fleetroll.llm.jaccard.components import find_component_roots
from fleetroll.llm.jaccard.regions import (
    DELEGATED,
    OPEN,
    ROUNDING_TOLERANCE,
    Region,
    JaccardSpace,
)
from fleetroll.llm.jaccard.shingles import ShingleSets
from fleetroll.llm.rows import broadcast_if_small, checkpoint_to_storage

# Tasks emit two kinds of rows: links (null `region`) and members of the next level's regions (null `other`).
_RESULT_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "other": pa.int64(),
        "similarity": pa.float64(),
        "region": pa.string(),
        "state": pa.int32(),
        "is_home": pa.bool_(),
        "n_shingles": pa.int64(),
        "oddness": pa.float64(),
    }
)
# Fixed cost added to each row's shingle count. Limits the rows per task, since every pair may need comparing.
_ROW_OVERHEAD = 500
_CHUNK_ROWS_PER_PIVOT = 8


@dataclass(frozen=True)
class PartitioningConfig:
    """Number of pivots per split and shingle budget for each task's home rows. Neither affects the results."""

    pivots: int = 16
    task_load: int = 1_000_000

    def __post_init__(self):
        if not 2 <= self.pivots <= 64 or self.task_load < 1:
            raise ValueError(
                "A split takes 2 to 64 pivots, and a task a positive load."
            )


def find_links(
    sets: DataFrame,
    families: DataFrame,
    threshold: Fraction,
    all_links: bool,
    partitioning: PartitioningConfig,
) -> DataFrame:
    """Return the links (key, other, similarity) between shingle sets in the same family.

    ``sets`` has columns (key, shingles) and ``families`` has (key, family, n_shingles, oddness). With ``all_links``,
    every link is returned at least once. Otherwise the edges only preserve the connected components, and
    ``similarity`` is null.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(
            split_batches_by_bytes(batches, "shingles"), "chunk_name"
        ):
            for start, stop in pairwise(
                find_run_offsets(batch["chunk_name"].to_numpy(zero_copy_only=False))
            ):
                yield from _process_chunk(
                    batch[start:stop], threshold, all_links, partitioning.pivots
                )

    # In any linked pair, one set has at most half the maximum combined outlier score, so sets above that only probe.
    max_outlier_score = float((1 - threshold) / threshold) + ROUNDING_TOLERANCE
    members = families.where(col("oddness") <= max_outlier_score).select(
        *("key", "n_shingles", "oddness"),
        col("family").cast("string").alias("region"),
        lit(OPEN).alias("state"),
        (col("oddness") <= max_outlier_score / 2).alias("is_home"),
    )
    level_results = []
    while (
        not (
            regions := checkpoint_to_storage(_plan_regions(members, partitioning))
        ).isEmpty()
        or not level_results
    ):
        assignments = checkpoint_to_storage(_deal(members, regions))
        # Deeper levels involve few documents, so semi-join first to avoid shuffling the other shingle sets.
        active_sets = sets.select("key", "shingles").join(
            broadcast_if_small(assignments.select("key")), "key", "left_semi"
        )
        chunks = assignments.join(active_sets, "key")
        # Partition by range: hash partitioning can put two full chunks in one task and leave others nearly empty.
        sorted_chunks = chunks.repartitionByRange("chunk_name").sortWithinPartitions(
            "chunk_name", _pivot_order()
        )
        level_results.append(
            checkpoint_to_storage(
                sorted_chunks.mapInArrow(
                    process_partition, from_arrow_schema(_RESULT_SCHEMA)
                )
            )
        )
        members = level_results[-1].where(isnotnull("region")).select(members.columns)
    return (
        reduce(DataFrame.unionByName, level_results)
        .where(isnull("region"))
        .select("key", "other", "similarity")
    )


def _pivot_order() -> Column:
    """Return the pivot sort key. Low outlier scores come first: an original connects all its edited copies at once."""
    return struct("oddness", xxhash64("key").alias("lot"))


def _plan_regions(members: DataFrame, partitioning: PartitioningConfig) -> DataFrame:
    """Return (region, fits, chunks, last_pivot) for each region that has rows to compare."""
    load = col("n_shingles") + _ROW_OVERHEAD
    is_home = col("is_home")
    region_stats = members.groupBy("region", "state").agg(
        count("*").alias("rows"),
        count_if(is_home).alias("homes"),
        F.sum(when(is_home, load)).alias("home_load"),
        F.sum(when(~is_home, load)).alias("guest_load"),
    )
    has_work = (col("rows") > col("homes")) | (
        (col("homes") > 1) & (col("state") == OPEN)
    )
    fits_in_task = (col("home_load") <= partitioning.task_load) | (
        col("homes") <= partitioning.pivots
    )
    probe_chunk_count = coalesce(
        ceil(col("guest_load") / partitioning.task_load), lit(1)
    )
    chunk_count = when(fits_in_task, probe_chunk_count).otherwise(
        ceil(col("rows") / (partitioning.pivots * _CHUNK_ROWS_PER_PIVOT))
    )

    home_rows = members.where(is_home).select("region", _pivot_order().alias("order"))
    ranked = home_rows.withColumn(
        "rank", row_number().over(Window.partitionBy("region").orderBy("order"))
    )
    pivots = ranked.where(col("rank") <= partitioning.pivots)
    region_plans = region_stats.where(has_work).select(
        "region", fits_in_task.alias("fits"), chunk_count.alias("chunks")
    )
    return region_plans.join(
        pivots.groupBy("region").agg(F.max("order").alias("last_pivot")), "region"
    )


def _deal(members: DataFrame, regions: DataFrame) -> DataFrame:
    """Assign rows to chunks. Replicate all home rows to every chunk if they fit in a task, or else only the pivots."""
    key_hash = xxhash64("key")
    is_replicated = col("is_home") & (
        col("fits") | (_pivot_order() <= col("last_pivot"))
    )
    chunk_ids = when(is_replicated, sequence(lit(0), col("chunks") - 1)).otherwise(
        array(pmod(key_hash, "chunks"))
    )
    assignments = (
        members.join(regions, "region")
        .withColumn("is_copied", is_replicated)
        .withColumn("chunk", explode(chunk_ids))
    )
    return assignments.withColumn("chunk_name", concat_ws("#", "region", "chunk")).drop(
        "chunks", "last_pivot"
    )


def _process_chunk(
    chunk: pa.RecordBatch, threshold: Fraction, all_links: bool, pivots: int
) -> Iterator[pa.RecordBatch]:
    region_name, state, fits_in_task, chunk_id = (
        chunk[column][0].as_py() for column in ("region", "state", "fits", "chunk")
    )
    is_home, is_replicated = (
        chunk[column].to_numpy(zero_copy_only=False)
        for column in ("is_home", "is_copied")
    )
    space = JaccardSpace(
        chunk["key"].to_numpy(),
        ShingleSets.unpack(chunk["shingles"]),
        threshold,
        all_links,
    )
    if fits_in_task and chunk_id > 0 and state == OPEN:
        state = DELEGATED
    region = Region(np.arange(len(chunk)), is_home, state, depth=region_name.count("/"))
    if fits_in_task:
        yield from _emit_links(space, space.join(region, pivots))
        return

    links, cells = space.split(region, np.flatnonzero(is_replicated))
    yield from _emit_links(space, iter([links]))
    for cell_id, cell in enumerate(cells):
        yield _build_result_batch(
            key=space.keys[cell.rows],
            region=[f"{region_name}/{cell_id}"] * len(cell.rows),
            state=[cell.state] * len(cell.rows),
            is_home=cell.is_home,
            n_shingles=space.sets.sizes[cell.rows],
            oddness=chunk["oddness"].take(cell.rows),
        )


def _emit_links(
    space: JaccardSpace, link_batches: Iterator[np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Yield all links with similarities if ``all_links`` is set, or else an edge from each non-root row to its root."""
    roots = row_indices = np.arange(len(space.keys))
    for rows, other_rows, intersection in (
        links.T for links in link_batches if len(links)
    ):
        if space.all_links:
            similarity = intersection / (
                space.sets.sizes[rows] + space.sets.sizes[other_rows] - intersection
            )
            yield _build_result_batch(
                key=space.keys[rows],
                other=space.keys[other_rows],
                similarity=similarity,
            )
        else:
            roots = find_component_roots(len(roots), roots[rows], roots[other_rows])[
                roots
            ]
    yield _build_result_batch(
        key=space.keys[roots != row_indices],
        other=space.keys[roots[roots != row_indices]],
    )


def _build_result_batch(**columns) -> pa.RecordBatch:
    all_columns = {
        field.name: columns.get(field.name, pa.nulls(len(columns["key"]), field.type))
        for field in _RESULT_SCHEMA
    }
    return pa.record_batch(all_columns, schema=_RESULT_SCHEMA)
