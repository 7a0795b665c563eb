"""Staging reads (scan_table): one Parquet dataset per extract, typed by its
declared schema so that a drifting file fails loudly instead of silently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstock.sources.schemas import ALL_DDL


def staging_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def read_staging(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one staging table under ``base_dir`` with its declared schema."""
    return spark.read.schema(ALL_DDL[table]).parquet(staging_path(base_dir, table))


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    """A typed, empty staging or document table."""
    return spark.createDataFrame([], ALL_DDL[table])
