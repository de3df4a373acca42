"""Typed scans of the store's tables.

Each table lives as ``<root>/<name>.parquet`` (a file or a folder of files).
Scans are lazy: projections and filters given here, or applied later, reach the
Parquet reader as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The store's tables, in load order.
TABLE_NAMES = (
    "provincias",
    "partidos",
    "localidades",
    "denominadores",
    "empresas",
    "empresa_historial",
    "misiones",
    "hallazgos",
    "evidencias",
    "senales",
    "costos_ia",
    "cambios_dispositivo",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Iterable[str] | None = None,
    where: Column | str | None = None,
) -> DataFrame:
    """Scan one table, optionally filtered and projected."""
    df = spark.read.parquet(table_path(root, name))
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df


def conform_table(df: DataFrame, schema: T.StructType, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """Shape incoming rows to a table's schema, column by column.

    A column the rows carry is cast to the table's type (a value that does not
    convert becomes null rather than failing the job); a column they lack
    takes its default, else null. As in the store, a default fills only an
    absent column: an explicit null stays null. Columns the table does not
    know are dropped.
    """
    defaults = defaults or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            value = F.col(field.name).try_cast(field.dataType)
        elif field.name in defaults:
            value = defaults[field.name].cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        cols.append(value.alias(field.name))
    return df.select(*cols)


class Tables:
    """Lazy access to every table under one root: ``Tables(spark, root).empresas``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)
