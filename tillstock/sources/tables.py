"""Parquet tables that are written whole (replace_table) or by partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def path_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Files and bytes under ``path``."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getFileCount(), summary.getLength()


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole content of ``path``.

    ``df`` must not read from ``path``.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (a periodic snapshot)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))
