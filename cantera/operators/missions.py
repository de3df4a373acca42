"""Research missions: the work queue, lease release, outcomes, funnels and limits.

Missions, findings, signals and calls all grow with the data. Each fact table is
reduced to one row per mission with a partial aggregation before it is joined
to the missions, and those joins share the mission id as key, so Spark reuses
one hash partitioning for all of them. Mission-type limits are a six-row
configuration table and are broadcast.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.functions.money import effective_cost, ratio
from cantera.functions.time import DEFAULT_AS_OF, instant, iso_utc_text, month_start, utc_date

# Settings per mission type: cost limit (USD), time limit (ms), minimum pieces
# of evidence for an accepted finding, human review required, most findings.
MISSION_TYPES = (
    ("discovery", "0.15", 150000, 1, False, 12),
    ("enrichment", "0.05", 90000, 1, False, 1),
    ("verification", "0.02", 60000, 1, False, 1),
    ("contact_research", "0.06", 90000, 1, True, 8),
    ("radar", "0.10", 120000, 1, False, 20),
    ("coverage_estimation", "0.08", 120000, 2, True, 1),
)

MISSION_TYPE_SCHEMA = T.StructType(
    [
        T.StructField("mission_type", T.StringType(), False),
        T.StructField("costo_max_usd", T.DecimalType(8, 6), False),
        T.StructField("timeout_ms", T.IntegerType(), False),
        T.StructField("min_evidencias", T.ShortType(), False),
        T.StructField("requiere_revision", T.BooleanType(), False),
        T.StructField("max_hallazgos", T.ShortType(), False),
    ]
)


def mission_type_config(spark: SparkSession, rows=MISSION_TYPES) -> DataFrame:
    """The mission-type settings as a DataFrame."""
    typed = [(t, Decimal(c), ms, ev, rev, mx) for t, c, ms, ev, rev, mx in rows]
    return spark.createDataFrame(typed, MISSION_TYPE_SCHEMA)


def _finding_counts(hallazgos: DataFrame) -> DataFrame:
    """Findings per mission by state (one row per mision_id)."""
    return hallazgos.groupBy("mision_id").agg(
        F.count(F.lit(1)).alias("hallazgos"),
        F.count_if(F.col("estado") == "aceptado").alias("aceptados"),
        F.count_if(F.col("estado") == "duplicado").alias("duplicados"),
        F.count_if(F.col("estado") == "rechazado").alias("rechazados"),
    )


def _call_costs(costos: DataFrame) -> DataFrame:
    """Effective spend per mission (one row per non-null mision_id)."""
    return (
        costos.where(F.col("mision_id").isNotNull())
        .groupBy("mision_id")
        .agg(F.sum(effective_cost()).alias("costo_usd"))
    )


def top_due_missions(
    misiones: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    k: int = 1000,
    lease_minutes: int = 10,
    enabled: bool = True,
) -> DataFrame:
    """The next k due pending missions, with the lease each would get.

    Order: urgent first, priority descending, created ascending, id as the
    final tie-break. When execution is disabled the result is empty. Budgets
    and the attempt limit are not considered. The top-k is a distributed
    ordered take; the rank is then numbered over at most k rows.
    """
    now = instant(as_of)
    order = [F.col("urgente").desc(), F.col("prioridad").desc(), F.col("creada").asc(), F.col("id").asc()]
    due = misiones.where((F.col("estado") == "pendiente") & (F.col("programada") <= now))
    if not enabled:
        due = due.where(F.lit(False))
    top = due.select("id", "urgente", "prioridad", "creada", "intentos").orderBy(*order).limit(k)
    return top.select(
        F.col("id").alias("mision_id"),
        F.row_number().over(Window.orderBy(*order)).alias("rango"),
        now.alias("inicio"),
        (now + F.make_dt_interval(mins=F.lit(lease_minutes))).alias("lease_hasta"),
        (F.col("intentos").cast("int") + 1).alias("intentos"),
    )


MISSION_QUEUE_SQL = """
select id as mision_id,
       row_number() over (order by urgente desc, prioridad desc, creada asc, id asc)::integer as rango,
       timestamptz '2025-07-01 00:00:00+00' as inicio,
       timestamptz '2025-07-01 00:10:00+00' as lease_hasta,
       (intentos + 1)::integer as intentos
from misiones
where estado = 'pendiente' and programada <= timestamptz '2025-07-01 00:00:00+00'
order by urgente desc, prioridad desc, creada asc, id asc
limit 1000
"""


def release_stale_missions(misiones: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """Release running missions whose lease ended before ``as_of``.

    Returns (the whole updated missions table, the released rows). A released
    mission goes back to ``pendiente``, or ``fallida`` once its attempts reach
    the maximum; its lease is cleared and a note is appended to ``error``. A
    lease ending exactly at ``as_of`` is not expired.
    """
    now = instant(as_of)
    stale = (F.col("estado") == "en_ejecucion") & (F.col("lease_hasta") < now)
    nuevo = F.when(F.col("intentos") >= F.col("max_intentos"), "fallida").otherwise("pendiente")
    note = F.concat(F.coalesce(F.col("error"), F.lit("")), F.lit(" | lease vencido " + iso_utc_text(as_of)))
    flagged = misiones.withColumn("_stale", F.coalesce(stale, F.lit(False)))
    updated = flagged.withColumns(
        {
            "estado": F.when(F.col("_stale"), nuevo).otherwise(F.col("estado")),
            "lease_hasta": F.when(F.col("_stale"), F.lit(None).cast("timestamp")).otherwise(F.col("lease_hasta")),
            "error": F.when(F.col("_stale"), note).otherwise(F.col("error")),
        }
    )
    released = updated.where(F.col("_stale")).select(
        F.col("id").alias("mision_id"), F.col("estado").alias("nuevo_estado"), "lease_hasta"
    )
    return updated.drop("_stale"), released


RELEASE_STALE_MISSIONS_SQL = """
select id as mision_id, case when intentos >= max_intentos then 'fallida' else 'pendiente' end as nuevo_estado,
       null::timestamptz as lease_hasta
from misiones where estado = 'en_ejecucion' and lease_hasta < timestamptz '2025-07-01 00:00:00+00'
"""


def mission_budget_breaches(
    misiones: DataFrame, hallazgos: DataFrame, senales: DataFrame, costos: DataFrame, types: DataFrame
) -> DataFrame:
    """Recompute each mission's counters and flag breaches of its type's limits.

    Flags are null for a mission type with no settings; the time flag is
    false when the duration is unknown.
    """
    signals = senales.where(F.col("mision_id").isNotNull()).groupBy("mision_id").agg(
        F.count(F.lit(1)).alias("senales")
    )
    base = misiones.select(F.col("id").alias("mision_id"), "mission_type", "duracion_ms")
    joined = (
        base.join(_finding_counts(hallazgos), "mision_id", "left")
        .join(signals, "mision_id", "left")
        .join(_call_costs(costos), "mision_id", "left")
        .join(F.broadcast(types), "mission_type", "left")
    )
    known = F.col("timeout_ms").isNotNull()
    n = F.coalesce(F.col("hallazgos"), F.lit(0))
    cost = F.coalesce(F.col("costo_usd"), F.lit(Decimal("0"))).cast("decimal(22,6)")
    return joined.select(
        "mision_id",
        n.alias("hallazgos"),
        F.coalesce(F.col("aceptados"), F.lit(0)).alias("aceptados"),
        F.coalesce(F.col("duplicados"), F.lit(0)).alias("duplicados"),
        F.coalesce(F.col("rechazados"), F.lit(0)).alias("rechazados"),
        F.coalesce(F.col("senales"), F.lit(0)).alias("senales"),
        cost.alias("costo_usd"),
        F.when(known, cost > F.col("costo_max_usd")).alias("excede_costo"),
        F.when(known, F.coalesce(F.col("duracion_ms") > F.col("timeout_ms"), F.lit(False))).alias("excede_tiempo"),
        F.when(known, n > F.col("max_hallazgos")).alias("excede_hallazgos"),
    )


MISSION_BUDGET_BREACHES_SQL = """
with lim(mission_type, costo, ms, maxh) as (
  values ('discovery', 0.15, 150000, 12), ('enrichment', 0.05, 90000, 1), ('verification', 0.02, 60000, 1),
         ('contact_research', 0.06, 90000, 8), ('radar', 0.10, 120000, 20), ('coverage_estimation', 0.08, 120000, 1)
), f as (
  select mision_id, count(*) as n, count(*) filter (where estado = 'aceptado') as acc,
         count(*) filter (where estado = 'duplicado') as dup, count(*) filter (where estado = 'rechazado') as rej
  from hallazgos group by 1
), s as (select mision_id, count(*) as n from senales where mision_id is not null group by 1),
c as (select mision_id, sum(coalesce(actual_cost_usd, estimated_cost_usd)) as costo from costos_ia where mision_id is not null group by 1)
select m.id as mision_id, coalesce(f.n, 0)::bigint as hallazgos, coalesce(f.acc, 0)::bigint as aceptados,
       coalesce(f.dup, 0)::bigint as duplicados, coalesce(f.rej, 0)::bigint as rechazados, coalesce(s.n, 0)::bigint as senales,
       coalesce(c.costo, 0)::decimal(22,6) as costo_usd,
       case when lim.mission_type is null then null else coalesce(c.costo, 0) > lim.costo end as excede_costo,
       case when lim.mission_type is null then null else coalesce(m.duracion_ms > lim.ms, false) end as excede_tiempo,
       case when lim.mission_type is null then null else coalesce(f.n, 0) > lim.maxh end as excede_hallazgos
from misiones m left join f on f.mision_id = m.id left join s on s.mision_id = m.id
left join c on c.mision_id = m.id left join lim on lim.mission_type = m.mission_type
"""


def strategy_metrics(misiones: DataFrame, hallazgos: DataFrame, costos: DataFrame) -> DataFrame:
    """Each strategy's running totals, recomputed from the facts.

    misiones_ejecutadas counts its completed missions; nuevas, duplicados and
    descartes count the accepted, duplicate and rejected findings of those
    completed missions; costo_total_usd sums the effective cost of the calls of
    all its missions, whatever their state.
    """
    per_mission = (
        misiones.where(F.col("estrategia_id").isNotNull())
        .select(F.col("id").alias("mision_id"), "estrategia_id", (F.col("estado") == "completada").alias("_done"))
        .join(_finding_counts(hallazgos), "mision_id", "left")
        .join(_call_costs(costos), "mision_id", "left")
    )

    def done(c: str):
        return F.sum(F.when(F.col("_done"), F.coalesce(F.col(c), F.lit(0))).otherwise(0))

    return per_mission.groupBy("estrategia_id").agg(
        F.count_if(F.col("_done")).alias("misiones_ejecutadas"),
        done("aceptados").cast("bigint").alias("nuevas"),
        done("duplicados").cast("bigint").alias("duplicados"),
        done("rechazados").cast("bigint").alias("descartes"),
        F.coalesce(F.sum("costo_usd"), F.lit(Decimal("0"))).cast("decimal(22,6)").alias("costo_total_usd"),
    )


STRATEGY_METRICS_SQL = """
with f as (
  select mision_id, count(*) filter (where estado = 'aceptado') as acc,
         count(*) filter (where estado = 'duplicado') as dup, count(*) filter (where estado = 'rechazado') as rej
  from hallazgos group by 1
), c as (select mision_id, sum(coalesce(actual_cost_usd, estimated_cost_usd)) as costo from costos_ia group by 1)
select m.estrategia_id, count(*) filter (where m.estado = 'completada')::bigint as misiones_ejecutadas,
       coalesce(sum(f.acc) filter (where m.estado = 'completada'), 0)::bigint as nuevas,
       coalesce(sum(f.dup) filter (where m.estado = 'completada'), 0)::bigint as duplicados,
       coalesce(sum(f.rej) filter (where m.estado = 'completada'), 0)::bigint as descartes,
       coalesce(sum(c.costo), 0)::decimal(22,6) as costo_total_usd
from misiones m left join f on f.mision_id = m.id left join c on c.mision_id = m.id
where m.estrategia_id is not null group by 1
"""


def mission_funnel(misiones: DataFrame, hallazgos: DataFrame) -> DataFrame:
    """Missions and what their findings became, per mission type and UTC month."""
    per_mission = misiones.select(
        F.col("id").alias("mision_id"),
        "mission_type",
        month_start(utc_date("creada")).alias("mes"),
        "estado",
    ).join(_finding_counts(hallazgos), "mision_id", "left")

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    agg = per_mission.groupBy("mission_type", "mes").agg(
        F.count(F.lit(1)).alias("misiones"),
        F.count_if(F.col("estado") == "completada").alias("completadas"),
        F.count_if(F.col("estado") == "fallida").alias("fallidas"),
        total("hallazgos").alias("hallazgos"),
        total("aceptados").alias("aceptados"),
        total("duplicados").alias("duplicados"),
        total("rechazados").alias("rechazados"),
    )
    return agg.withColumn("tasa_aceptacion", ratio(F.col("aceptados"), F.col("hallazgos"), 4, 10))


MISSION_FUNNEL_SQL = """
with f as (
  select mision_id, count(*) as n, count(*) filter (where estado = 'aceptado') as acc,
         count(*) filter (where estado = 'duplicado') as dup, count(*) filter (where estado = 'rechazado') as rej
  from hallazgos group by 1
), a as (
  select m.mission_type, date_trunc('month', timezone('UTC', m.creada))::date as mes, count(*)::bigint as misiones,
         count(*) filter (where m.estado = 'completada')::bigint as completadas,
         count(*) filter (where m.estado = 'fallida')::bigint as fallidas,
         coalesce(sum(f.n), 0)::bigint as hallazgos, coalesce(sum(f.acc), 0)::bigint as aceptados,
         coalesce(sum(f.dup), 0)::bigint as duplicados, coalesce(sum(f.rej), 0)::bigint as rechazados
  from misiones m left join f on f.mision_id = m.id group by 1, 2
)
select *, case when hallazgos = 0 then null
               else ((20000 * aceptados + hallazgos) // (2 * hallazgos)) * 0.0001 end::decimal(10,4) as tasa_aceptacion
from a
"""


def mission_duration_percentiles(misiones: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of finished missions' durations per type.

    ``percentile_approx`` keeps a bounded sketch per group and task, so a type
    holding most missions costs no more memory than a small one; its rank
    error is at most n / accuracy (0.01% by default).
    """
    q = F.percentile_approx("duracion_ms", [0.5, 0.9, 0.99], accuracy)
    return (
        misiones.where(F.col("duracion_ms").isNotNull())
        .groupBy("mission_type")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "mission_type",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )
