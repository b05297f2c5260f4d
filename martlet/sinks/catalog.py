"""Naming stored tables in the session catalog, so SQL users can query them.

A versioned table moves to a new folder with every change. Its catalog entry is
therefore a view over the current folder, which :func:`refresh` points at the
new one in a single step.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from martlet.sinks import versioned

_PATH = "martlet.path"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _point(spark: SparkSession, name: str, path: str) -> None:
    (folder,) = versioned.data_paths(spark, path)
    kept, source = path.replace("\\", "\\\\").replace("'", "\\'"), folder.replace("`", "``")
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} TBLPROPERTIES ('{_PATH}' = '{kept}') AS SELECT * FROM parquet.`{source}`")


def register(spark: SparkSession, name: str, path: str) -> None:
    """Name the unpartitioned versioned table at ``path`` ``name`` (``namespace.table``), creating the namespace if absent."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name.rsplit('.', 1)[0])}")
    _point(spark, name, path)


def refresh(spark: SparkSession, name: str) -> None:
    """Show SQL users the table as it is stored now."""
    found = spark.sql(f"SHOW TBLPROPERTIES {_quote(name)} ('{_PATH}')").first()
    _point(spark, name, found["value"])
