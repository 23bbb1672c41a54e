"""Input size estimation and size-based repartitioning."""

from pyspark.sql import DataFrame

_INPUT_BYTES_PER_TASK = 2 * 2**20


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the sources of ``df`` from plan statistics, without running a job."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for CPU-bound work, which Spark would otherwise run in too few tasks.

    Uses at least one partition per core. Larger inputs get more, up to ``spark.sql.shuffle.partitions``.
    """
    spark = df.sparkSession
    num_partitions = min(
        estimate_input_bytes(df) // _INPUT_BYTES_PER_TASK,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )
