"""Repartition DataFrames for parallelism and split them into batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import percentile_approx

_MIN_SPLIT_BYTES = 4 << 20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition ahead of expensive per-row work if the scan would have fewer partitions than cores.

    Spark's minimum file split is a few megabytes, so this only affects small inputs with few files.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(scans.apply(i).stats().sizeInBytes())) for i in range(scans.size())
    )
    needs_repartition = (
        size_bytes < num_cores * _MIN_SPLIT_BYTES and len(df.inputFiles()) < num_cores
    )
    return df.repartition(num_cores) if needs_repartition else df


def split_by_range(
    df: DataFrame, range_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into roughly equal batches by consecutive ranges of a non-null numeric key.

    Every row is in exactly one batch. Ties are not split, so there may be fewer batches than requested.
    """
    if num_batches < 2:
        return [df]
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = sorted(
        set(df.agg(percentile_approx(range_key, quantiles, 100)).first()[0] or ())
    )
    batches = []
    for boundary in boundaries:
        batches.append(df.where(range_key <= boundary))
        df = df.where(range_key > boundary)
    return [*batches, df]
