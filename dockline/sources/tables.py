"""Reading the platform's Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockline.session import new_output_dir

#: Largest input that is dealt anew to use every core.
SPREAD_BYTES = 1 << 30


def read_table(spark: SparkSession, folder: str, name: str, spread: bool = False) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``.

    With ``spread``, a scan that yields fewer tasks than the session's parallelism (a small
    file in one row group) is spread over more tasks, so CPU-heavy work such as JSON
    parsing uses every core. Large inputs already arrive in many splits and are left as
    they are.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if spread:
        df = spread_small_scan(df)
    return df


def scan_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` reads, as Spark estimates it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when its scan has fewer splits.

    Inputs above SPREAD_BYTES are never shuffled, however many cores the cluster has.
    """
    if df.isStreaming or scan_bytes(df) > SPREAD_BYTES:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared folder and read back, for results that several steps read."""
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
