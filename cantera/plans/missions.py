"""Mission and signal jobs over the tables under ``root``.

Jobs that change a table write the new snapshot under the shared folder
(``spark.checkpoint.dir``) and return their report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.operators import missions, signals
from cantera.session import new_output_dir
from cantera.sources.sinks import write_snapshot
from cantera.sources.tables import Tables


def mission_queue(spark: SparkSession, root: str) -> DataFrame:
    return missions.top_due_missions(Tables(spark, root).misiones, k=1000, lease_minutes=10, enabled=True)


def release_stale_missions(spark: SparkSession, root: str) -> DataFrame:
    """Write the missions snapshot with stale leases released, and their number; return the released rows."""
    updated, released = missions.release_stale_missions(Tables(spark, root).misiones)
    out = new_output_dir(spark, "misiones")
    write_snapshot(updated, f"{out}/misiones")
    write_snapshot(released.agg(F.count("*").alias("liberadas")), f"{out}/liberadas")
    return released


def mission_budget_breaches(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missions.mission_budget_breaches(
        t.misiones, t.hallazgos, t.senales, t.costos_ia, missions.mission_type_config(spark)
    )


def strategy_metrics(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missions.strategy_metrics(t.misiones, t.hallazgos, t.costos_ia)


def mission_funnel(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return missions.mission_funnel(t.misiones, t.hallazgos)


def mission_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return missions.mission_duration_percentiles(Tables(spark, root).misiones)


def signal_expiry(spark: SparkSession, root: str) -> DataFrame:
    return signals.with_signal_expiry(Tables(spark, root).senales).select("id", "vence")


def active_signals(spark: SparkSession, root: str) -> DataFrame:
    """Write the signals snapshot with expired ones marked; rank the live ones from it."""
    expired = signals.expire_signals(Tables(spark, root).senales)
    snapshot = write_snapshot(expired.drop("vence"), new_output_dir(spark, "senales"))
    return signals.active_signals(snapshot)


def link_signals(spark: SparkSession, root: str) -> DataFrame:
    """Link signals to the companies that their findings name; write the signals; return the links."""
    t = Tables(spark, root)
    linked = signals.link_signals(t.senales, t.hallazgos, t.empresas)
    return write_snapshot(linked, new_output_dir(spark, "link_signals")).select("id", "hallazgo_id", "empresa_id")
