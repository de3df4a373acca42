"""Jobs that load or purge the whole store under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cantera.operators import references
from cantera.session import new_output_dir
from cantera.sources.sinks import write_snapshot
from cantera.sources.tables import TABLE_NAMES, Tables

STORE_TABLES = tuple(name for name in TABLE_NAMES if name != "cambios_dispositivo")


def read_store(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: Tables(spark, root).get(name) for name in STORE_TABLES}


def purge_discarded(spark: SparkSession, root: str) -> DataFrame:
    """Delete what research discarded and places without a census code; write every table; report all rows affected."""
    done = references.delete_rows(read_store(spark, root), references.discarded())
    out = new_output_dir(spark, "purge_discarded")
    for name, rows in done.tables.items():
        write_snapshot(rows, f"{out}/{name}")
    return done.effects


def load_store(spark: SparkSession, root: str) -> DataFrame:
    """Load a full dump into an empty store; write loaded and rejected rows; report the rejected ones with reasons."""
    done = references.load_store(read_store(spark, root))
    out = new_output_dir(spark, "load_store")
    for name, rows in done.tables.items():
        write_snapshot(rows, f"{out}/{name}")
    rejected = {name: write_snapshot(rows, f"{out}/rechazadas/{name}") for name, rows in done.rejected.items()}
    return references.labelled(rejected, "motivos")
