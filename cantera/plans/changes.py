"""Change-data jobs over the tables under ``root``: audit log, history, upserts, deletes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cantera.functions.time import utc_date
from cantera.operators import changes, quality
from cantera.session import new_output_dir
from cantera.sources.sinks import append_log, read_log, write_snapshot
from cantera.sources.tables import Tables


def append_audit_log(spark: SparkSession, root: str, batch_id: str = "empresa_historial") -> DataFrame:
    """Append the history rows to a log partitioned by UTC day, twice; return rows per day.

    The second append replays the same batch id, which by design adds nothing,
    so the log holds each input row exactly once.
    """
    batch = Tables(spark, root).empresa_historial
    log_dir = new_output_dir(spark, "audit_log")
    for _ in range(2):
        append_log(batch, log_dir, batch_id, utc_date("creado"))
    return read_log(spark, log_dir, batch.schema).groupBy(F.col("dia").cast("date").alias("dia")).agg(F.count(F.lit(1)).alias("filas"))


def field_values_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return changes.field_values_as_of(Tables(spark, root).empresa_historial, t)


def upsert_denominators(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the denominators into themselves; write the snapshot and return its key columns."""
    den = Tables(spark, root).denominadores
    result = write_snapshot(changes.upsert_denominators(den, den), new_output_dir(spark, "denominadores"))
    return result.select("id", "cantidad", "metodo", "ultima_actualizacion")


def cascade_delete_companies(spark: SparkSession, root: str) -> DataFrame:
    """Delete inactive companies with their cascade; write every snapshot; report per table.

    The signals left after nulling are checked again, since a signal whose
    finding was deleted can now break the rule that a linked company needs a
    finding; the checked split is written next to the snapshots.
    """
    t = Tables(spark, root)
    before = {name: t.get(name) for name in changes.CASCADE_TABLES}
    after = changes.cascade_delete(before, ~F.col("activa"))
    out = new_output_dir(spark, "cascade_delete")
    report = []
    for name in changes.CASCADE_TABLES:
        # counted while the snapshot is written, so the cascade runs once for each table
        seen = Observation(name)
        rows = after[name].observe(seen, F.count("*").alias("restantes"), F.count_if("_anulada").alias("anuladas"))
        write_snapshot(rows.drop("_anulada"), f"{out}/{name}")
        left, nulled = seen.get["restantes"], seen.get["anuladas"]
        report.append((name, before[name].count() - left, nulled, left))
    senales = spark.read.parquet(f"{out}/senales")
    checked = quality.with_violations(senales, quality.signal_rules())
    write_snapshot(checked.withColumn("rechazada", F.size("motivos") > 0), f"{out}/senales_checked", ["rechazada"])
    return spark.createDataFrame(report, "tabla string, borradas long, anuladas long, restantes long")
