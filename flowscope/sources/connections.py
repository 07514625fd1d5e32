"""Headerless connection-record CSV files, read with the fixed 43-field layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowscope.catalog import CONNECTION_FIELDS


def connection_schema() -> str:
    """The fixed 43-field connection layout as a DDL string (no inference)."""
    return ", ".join(f"`{name}` {kind}" for name, kind in CONNECTION_FIELDS)


def read_connection_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless connection CSV files with the fixed schema; malformed cells become null."""
    return spark.read.schema(connection_schema()).option("header", False).option("mode", "PERMISSIVE").csv(path)
