"""Governance reports: writes no grant allows, approval expiry, traffic sources.

The store enforced row security per role. Here the grants are data and the
check is a report over a log of writes: an anti-join of the log to the
(broadcast, fixed-size) grants table finds every write that no grant allows,
whatever the volume of the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Role grants of the store: table, role, allowed actions. Anything else is
# denied. The agent runs as service_role and a person as authenticated.
GRANTS = (
    ("paises", "authenticated", "select"),
    ("provincias", "authenticated", "select"),
    ("partidos", "authenticated", "select"),
    ("localidades", "authenticated", "select"),
    ("denominadores", "authenticated", "select insert update"),
    ("paises", "service_role", "select insert update delete"),
    ("provincias", "service_role", "select insert update delete"),
    ("partidos", "service_role", "select insert update delete"),
    ("localidades", "service_role", "select insert update delete"),
    ("denominadores", "service_role", "select insert update delete"),
    ("empresas", "authenticated", "select insert update delete"),
    ("empresas", "service_role", "select insert update delete"),
    ("empresa_contactos", "authenticated", "select insert update delete"),
    ("empresa_contactos", "service_role", "select insert update delete"),
    ("empresa_historial", "authenticated", "select insert"),
    ("empresa_historial", "service_role", "insert"),
    ("empresa_obras", "authenticated", "select"),
    ("empresa_obras", "service_role", "select insert update delete"),
    ("misiones", "authenticated", "select insert update"),
    ("misiones", "service_role", "select insert update delete"),
    ("estrategias", "authenticated", "select insert update"),
    ("estrategias", "service_role", "select update"),
    ("mission_type_config", "authenticated", "select update"),
    ("mission_type_config", "service_role", "select"),
    ("hallazgos", "authenticated", "select update"),
    ("hallazgos", "service_role", "select insert update delete"),
    ("evidencias", "authenticated", "select update"),
    ("evidencias", "service_role", "select insert update delete"),
    ("senales", "authenticated", "select update"),
    ("senales", "service_role", "select insert update delete"),
    ("costos_ia", "authenticated", "select"),
    ("costos_ia", "service_role", "insert update"),
    ("precios_ia", "authenticated", "select insert update delete"),
    ("precios_ia", "service_role", "select"),
    ("presupuestos", "authenticated", "select insert update delete"),
    ("presupuestos", "service_role", "select"),
    ("audit_logs", "authenticated", "select insert"),
    ("audit_logs", "service_role", "insert"),
    ("aprobaciones", "authenticated", "select update"),
    ("aprobaciones", "service_role", "select insert"),
    ("sistema_config", "authenticated", "select update"),
    ("sistema_config", "service_role", "select"),
)


def grants_table(spark: SparkSession, grants=GRANTS) -> DataFrame:
    """One row per (table, role, action) allowed."""
    rows = [(t, r, a) for t, r, actions in grants for a in actions.split()]
    return spark.createDataFrame(rows, "table_name string, role string, action string")


def audit_writes(write_log: DataFrame, grants: DataFrame) -> DataFrame:
    """Logged writes that no grant allows, with the reason.

    ``write_log`` has role, table_name, action and payload (JSON text). A
    write is denied by default (``sin_permiso``); a person's new mission must
    also say it was created by a person (``creada_por_invalida``).
    """
    keys = ["table_name", "role", "action"]
    known = write_log.join(F.broadcast(grants.select(*keys).distinct().withColumn("_allowed", F.lit(True))), keys, "left")
    human_mission = (
        (F.col("table_name") == "misiones") & (F.col("role") == "authenticated") & (F.col("action") == "insert")
    )
    by_person = F.coalesce(F.get_json_object("payload", "$.creada_por") == "humano", F.lit(False))
    reason = F.when(F.col("_allowed").isNull(), "sin_permiso").when(human_mission & ~by_person, "creada_por_invalida")
    return known.withColumn("motivo", reason).where(F.col("motivo").isNotNull()).drop("_allowed")


def traffic_sources(page_events: DataFrame) -> DataFrame:
    """Visits and demo conversions per traffic source of the landing page.

    The source is ``utm_source``, else the referrer's host, else ``directo``.
    Returns visitas, conversiones and tasa (conversions per visit, 4 decimals).
    """
    host = F.regexp_extract(F.coalesce(F.col("referrer"), F.lit("")), r"^[a-z]+://([^/:?#]+)", 1)
    source = F.coalesce(
        F.when(F.trim(F.col("utm_source")) != "", F.lower(F.trim(F.col("utm_source")))),
        F.when(host != "", F.lower(F.regexp_replace(host, r"^www\.", ""))),
        F.lit("directo"),
    )
    per_source = page_events.groupBy(source.alias("fuente")).agg(
        F.count(F.lit(1)).alias("visitas"), F.count_if(F.col("is_conversion")).alias("conversiones")
    )
    return per_source.select(
        "fuente",
        "visitas",
        "conversiones",
        F.round(F.col("conversiones").cast("decimal(20,0)") / F.col("visitas").cast("decimal(20,0)"), 4)
        .cast("decimal(10,4)")
        .alias("tasa"),
    )
