"""Corpus sharding using a weighted hash tree, with a deterministic pseudorandom order within each shard."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    floor,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from fleetroll.llm.rows import checkpoint_to_storage, unused_column_name
from fleetroll.llm.shard_tree import ShardTree
from fleetroll.operators.columns import select_columns

# Use several slices per shuffle partition to balance partition sizes.
_SLICES_PER_PARTITION = 4


def shard_for_key(key: Column, tree: ShardTree) -> Column:
    """Return the shard number for a key of any type. Null is treated as a regular key."""

    @arrow_udf("int")
    def lookup_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(tree.place(hashes.to_numpy().view(np.uint64)))

    return lookup_shards(xxhash64(key.cast("string")))


def assign_shards(docs: DataFrame, tree: ShardTree, seed: int = 0) -> DataFrame:
    """Add ``shard``, which depends only on ``doc_id`` and the tree, and ``slot``, the zero-based index in that shard.

    Slots are ordered by a hash of the seed, id and text. Each shard is split into hash-range slices, which are numbered
    in parallel and offset by the row counts of preceding slices. This shuffles the texts once without sending a whole
    shard to one task. Tasks get consecutive slices with roughly equal row totals, so each writes few files. The
    broadcast offset table has only a few rows per shard or shuffle partition.

    Rows with the same id, including null, share a shard. Duplicate rows get adjacent slots. Null and empty texts are
    assigned normally, and empty input returns an empty result.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_width = (2**63 - 1) // math.ceil(
        _SLICES_PER_PARTITION * num_partitions / len(tree.numbers)
    )
    hash_col, slice_col, offset_col, partition_col = (
        unused_column_name(docs, name) for name in ("lot", "piece", "start", "task")
    )
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 1)
    hashed = docs.withColumns(
        {"shard": shard_for_key(col("doc_id"), tree), hash_col: sort_hash}
    )
    sliced = hashed.withColumn(slice_col, expr(f"{hash_col} div {slice_width}"))

    def count_preceding_rows(*group_cols: str) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy("shard", slice_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return zeroifnull(F.sum("count").over(window))

    partition_id = floor(
        count_preceding_rows()
        * num_partitions
        / F.sum("count").over(Window.partitionBy())
    ).cast("int")
    counts = sliced.groupBy("shard", slice_col).count()
    offsets = checkpoint_to_storage(
        counts.select(
            "shard",
            slice_col,
            count_preceding_rows("shard").alias(offset_col),
            partition_id.alias(partition_col),
        )
    )
    with_offsets = select_columns(
        sliced.join(broadcast(offsets), ["shard", slice_col]),
        [*sliced.columns, offset_col, partition_col],
    )
    row_number = F.row_number().over(
        Window.partitionBy("shard", slice_col, partition_col).orderBy(
            hash_col, "doc_id"
        )
    )
    repartitioned = with_offsets.repartitionById(num_partitions, col(partition_col))
    return repartitioned.withColumn("slot", col(offset_col) + row_number - 1).drop(
        hash_col, slice_col, offset_col, partition_col
    )


def write_shards(
    docs: DataFrame, tree: ShardTree, path: str, seed: int = 0
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new path as Parquet, partitioned by shard, and read it back."""
    assigned = assign_shards(docs, tree, seed)
    assigned.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(assigned.schema).parquet(path)
