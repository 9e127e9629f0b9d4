"""Reading stored tables.

A table ``name`` under a root folder lives at ``<root>/<name>.parquet`` (one
file or a folder of files). Readers only declare the scan; Catalyst prunes
columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The stored table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet data at ``path`` with ``schema``; an empty DataFrame when nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
