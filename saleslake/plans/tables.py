"""Access to the raw tables kept as one Parquet dataset per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))
