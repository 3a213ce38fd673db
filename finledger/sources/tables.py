"""Parquet tables of a ledger landing folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``:
``ledger_lines`` (flat raw lines), ``pl_reports`` (column-report documents),
``pl_statements`` (period-statement documents), ``load_runs`` (the run log of
earlier loads), and the dimensions ``account_dim``, ``category_rules`` and
``source_dim`` as an earlier load left them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "ledger_lines",
    "pl_reports",
    "pl_statements",
    "load_runs",
    "account_dim",
    "category_rules",
    "source_dim",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a landing folder."""
    return spark.read.parquet(table_path(folder, name))
