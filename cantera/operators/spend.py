"""Model-call spend: variance, daily and monthly views, unit cost, pricing, budgets.

Calls (``costos_ia``) are the fact table. Every report reduces them with a
partial (map-side) aggregation before any join, so a shuffle carries one row
per group and task instead of one row per call. Price lists and budgets are
small configuration tables and are broadcast.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.functions.money import effective_cost, ratio, round_half_up
from cantera.functions.time import BUSINESS_ZONE, local_date, month_start, utc_date
from cantera.operators.matching import spread_nulls


def cost_variance(costos: DataFrame) -> DataFrame:
    """Each call's effective cost and its difference from the estimate."""
    cost = effective_cost()
    return costos.select(
        "id",
        cost.alias("costo_usd"),
        (cost - F.col("estimated_cost_usd")).alias("diferencia_usd"),
    )


COST_VARIANCE_SQL = """
select id, coalesce(actual_cost_usd, estimated_cost_usd)::decimal(12,6) as costo_usd,
       (coalesce(actual_cost_usd, estimated_cost_usd) - estimated_cost_usd)::decimal(13,6) as diferencia_usd
from costos_ia
"""


def daily_spend(costos: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Effective spend, calls and web searches per local calendar day."""
    return (
        costos.groupBy(local_date("creado", zone).alias("dia"))
        .agg(
            F.sum(effective_cost()).alias("gasto_usd"),
            F.count(F.lit(1)).alias("llamadas"),
            F.sum(F.col("busquedas_web").cast("bigint")).alias("busquedas"),
        )
    )


DAILY_SPEND_SQL = """
select timezone('America/Argentina/Buenos_Aires', creado)::date as dia,
       sum(coalesce(actual_cost_usd, estimated_cost_usd))::decimal(22,6) as gasto_usd,
       count(*)::bigint as llamadas, sum(busquedas_web)::bigint as busquedas
from costos_ia group by 1
"""


def monthly_spend(costos: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Effective spend and calls per local calendar month."""
    return costos.groupBy(month_start(local_date("creado", zone)).alias("mes")).agg(
        F.sum(effective_cost()).alias("gasto_usd"),
        F.count(F.lit(1)).alias("llamadas"),
    )


MONTHLY_SPEND_SQL = """
select date_trunc('month', timezone('America/Argentina/Buenos_Aires', creado))::date as mes,
       sum(coalesce(actual_cost_usd, estimated_cost_usd))::decimal(22,6) as gasto_usd,
       count(*)::bigint as llamadas
from costos_ia group by 1
"""


def cost_per_company(costos: DataFrame, hallazgos: DataFrame, fan_out: bool = True) -> DataFrame:
    """Monthly spend per new company from accepted findings (UTC months).

    A call is linked to the accepted findings (with a company) of its mission.
    With ``fan_out`` a call linked to n findings counts n times in the spend,
    as a plain join of calls to findings would count it; without, once. The
    fan-out is computed from per-mission counts, never by materialising the
    call-finding pairs, and calls are summed per mission and month before any join.
    """
    accepted = hallazgos.where((F.col("estado") == "aceptado") & F.col("empresa_id").isNotNull()).select(
        "mision_id", "empresa_id"
    )
    calls = (
        costos.groupBy("mision_id", month_start(utc_date("creado")).alias("mes"))
        .agg(F.sum(effective_cost()).alias("costo"))
    )
    if fan_out:
        per_mission = accepted.groupBy("mision_id").agg(F.count(F.lit(1)).alias("_n"))
        weighted = calls.join(per_mission, "mision_id", "left").select(
            "mes", (F.col("costo") * F.coalesce(F.col("_n"), F.lit(1))).alias("costo")
        )
    else:
        weighted = calls
    spend = weighted.groupBy("mes").agg(F.sum("costo").cast("decimal(22,6)").alias("gasto_usd"))
    mission_months = calls.where(F.col("mision_id").isNotNull()).select("mision_id", "mes").distinct()
    companies = (
        mission_months.join(accepted.distinct(), "mision_id")
        .groupBy("mes")
        .agg(F.count_distinct("empresa_id").alias("empresas_nuevas"))
    )
    out = spend.join(companies, "mes", "left").withColumn(
        "empresas_nuevas", F.coalesce(F.col("empresas_nuevas"), F.lit(0))
    )
    return out.select(
        "mes",
        "gasto_usd",
        "empresas_nuevas",
        ratio(F.col("gasto_usd"), F.col("empresas_nuevas"), 4, 22).alias("usd_por_empresa"),
    )


COST_PER_COMPANY_SQL = """
with acc as (
  select mision_id, empresa_id from hallazgos where estado = 'aceptado' and empresa_id is not null
), calls as (
  select id, mision_id, date_trunc('month', timezone('UTC', creado))::date as mes,
         coalesce(actual_cost_usd, estimated_cost_usd) as costo from costos_ia
), linked as (
  select c.id, c.mes, c.costo, a.empresa_id from calls c left join acc a on a.mision_id = c.mision_id
), m as (
  select mes, sum(costo)::decimal(22,6) as gasto_usd, count(distinct empresa_id)::bigint as empresas_nuevas
  from linked group by mes
)
select mes, gasto_usd, empresas_nuevas,
  case when empresas_nuevas = 0 then null
       else sign(gasto_usd) * ((2 * abs(gasto_usd * 1000000)::hugeint + 100 * empresas_nuevas) // (200 * empresas_nuevas))
            * 0.0001 end::decimal(22,4) as usd_por_empresa
from m
"""

COST_PER_COMPANY_ONCE_SQL = """
with acc as (
  select mision_id, empresa_id from hallazgos where estado = 'aceptado' and empresa_id is not null
), calls as (
  select id, mision_id, date_trunc('month', timezone('UTC', creado))::date as mes,
         coalesce(actual_cost_usd, estimated_cost_usd) as costo from costos_ia
), s as (
  select mes, sum(costo)::decimal(22,6) as gasto_usd from calls group by mes
), e as (
  select c.mes, count(distinct a.empresa_id)::bigint as n from calls c join acc a on a.mision_id = c.mision_id group by c.mes
), m as (
  select s.mes, s.gasto_usd, coalesce(e.n, 0)::bigint as empresas_nuevas from s left join e on e.mes = s.mes
)
select mes, gasto_usd, empresas_nuevas,
  case when empresas_nuevas = 0 then null
       else sign(gasto_usd) * ((2 * abs(gasto_usd * 1000000)::hugeint + 100 * empresas_nuevas) // (200 * empresas_nuevas))
            * 0.0001 end::decimal(22,4) as usd_por_empresa
from m
"""

# List prices: provider, model, USD per million input tokens, per million
# output tokens, per web search, valid from, valid to (inclusive; None = open).
DEFAULT_PRICES = (
    ("labia", "modelo-grande-2", "3.0000", "15.0000", "0.010000", dt.date(2024, 1, 1), None),
    ("labia", "modelo-chico-1", "0.8000", "4.0000", "0.010000", dt.date(2024, 1, 1), None),
)

PRICE_SCHEMA = T.StructType(
    [
        T.StructField("proveedor", T.StringType(), False),
        T.StructField("modelo", T.StringType(), False),
        T.StructField("precio_entrada_mtok", T.DecimalType(10, 4), False),
        T.StructField("precio_salida_mtok", T.DecimalType(10, 4), False),
        T.StructField("precio_busqueda", T.DecimalType(10, 6), False),
        T.StructField("vigente_desde", T.DateType(), False),
        T.StructField("vigente_hasta", T.DateType(), True),
    ]
)


def price_list(spark: SparkSession, rows=DEFAULT_PRICES) -> DataFrame:
    """A price list DataFrame from (provider, model, in, out, search, from, to) rows."""
    typed = [(p, m, Decimal(i), Decimal(o), Decimal(s), f, t) for p, m, i, o, s, f, t in rows]
    return spark.createDataFrame(typed, PRICE_SCHEMA)


def price_segments(prices: DataFrame) -> DataFrame:
    """Turn possibly overlapping price periods into non-overlapping segments.

    On any day the period with the latest start that covers it wins. The
    segments say which period wins from ``seg_desde`` through ``seg_hasta``
    (inclusive, null = open), so each call matches at most one segment and the
    pricing join needs no per-call ranking. Works on the price list only.
    """
    keys = ["proveedor", "modelo"]
    bounds = (
        prices.select(*keys, F.col("vigente_desde").alias("b"))
        .unionByName(
            prices.where(F.col("vigente_hasta").isNotNull()).select(*keys, F.date_add("vigente_hasta", 1).alias("b"))
        )
        .distinct()
    )
    w = Window.partitionBy(*keys).orderBy("b")
    segs = bounds.select(*keys, F.col("b").alias("seg_desde"), F.date_sub(F.lead("b").over(w), 1).alias("seg_hasta"))
    covering = segs.join(prices, keys).where(
        (F.col("vigente_desde") <= F.col("seg_desde"))
        & (F.col("vigente_hasta").isNull() | (F.col("vigente_hasta") >= F.col("seg_desde")))
    )
    pick = Window.partitionBy(*keys, "seg_desde").orderBy(F.col("vigente_desde").desc())
    return (
        covering.withColumn("_r", F.row_number().over(pick))
        .where(F.col("_r") == 1)
        .select(*keys, "seg_desde", "seg_hasta", "precio_entrada_mtok", "precio_salida_mtok", "precio_busqueda")
    )


def estimate_costs(costos: DataFrame, prices: DataFrame) -> DataFrame:
    """Price every call at the list price valid on the UTC day of the call.

    precio = tokens_in / 1e6 * in price + tokens_out / 1e6 * out price
    + searches * search price, exact decimal rounded half up to 6 places; cache
    tokens have no price. Null when no price is valid. The price list is a
    small configuration table and is broadcast; calls are never shuffled.
    """
    segs = price_segments(prices).alias("p")
    calls = costos.select(
        "id", "proveedor", "modelo", "tokens_entrada", "tokens_salida", "busquedas_web", "estimated_cost_usd",
        utc_date("creado").alias("_dia"),
    ).alias("c")
    cond = (
        (F.col("c.proveedor") == F.col("p.proveedor"))
        & (F.col("c.modelo") == F.col("p.modelo"))
        & (F.col("c._dia") >= F.col("p.seg_desde"))
        & (F.col("p.seg_hasta").isNull() | (F.col("c._dia") <= F.col("p.seg_hasta")))
    )
    per_token = F.lit(Decimal("0.000001"))
    tokens = (
        F.col("tokens_entrada").cast("decimal(10,0)") * F.col("precio_entrada_mtok")
        + F.col("tokens_salida").cast("decimal(10,0)") * F.col("precio_salida_mtok")
    ) * per_token
    precio = round_half_up(tokens + F.col("busquedas_web").cast("decimal(10,0)") * F.col("precio_busqueda"), 6, 12)
    return calls.join(F.broadcast(segs), cond, "left").select(
        F.col("c.id").alias("id"),
        precio.alias("precio_usd"),
        (F.col("estimated_cost_usd") - precio).alias("diferencia_usd"),
    )


ESTIMATE_COSTS_SQL = """
with p(proveedor, modelo, pin, pout, ps) as (
  values ('labia', 'modelo-grande-2', 3.0000::decimal(10,4), 15.0000::decimal(10,4), 0.010000::decimal(10,6)),
         ('labia', 'modelo-chico-1', 0.8000::decimal(10,4), 4.0000::decimal(10,4), 0.010000::decimal(10,6))
), priced as (
  select c.id, c.estimated_cost_usd,
         case when p.proveedor is null or timezone('UTC', c.creado)::date < date '2024-01-01' then null
              else round((c.tokens_entrada::decimal(20,0) * p.pin + c.tokens_salida::decimal(20,0) * p.pout)::decimal(30,4)
                         * 0.000001::decimal(7,6) + c.busquedas_web::decimal(20,0) * p.ps, 6) end::decimal(12,6) as precio_usd
  from costos_ia c left join p on p.proveedor = c.proveedor and p.modelo = c.modelo
)
select id, precio_usd, (estimated_cost_usd - precio_usd)::decimal(13,6) as diferencia_usd from priced
"""


def price_drift(costos: DataFrame) -> DataFrame:
    """Actual minus estimated charges per provider, model and UTC month."""
    agg = (
        costos.where(F.col("actual_cost_usd").isNotNull())
        .groupBy("proveedor", "modelo", month_start(utc_date("creado")).alias("mes"))
        .agg(
            F.count(F.lit(1)).alias("llamadas"),
            F.sum("estimated_cost_usd").alias("estimado_usd"),
            F.sum("actual_cost_usd").alias("real_usd"),
        )
    )
    desvio = F.col("real_usd") - F.col("estimado_usd")
    return agg.select(
        "proveedor",
        "modelo",
        "mes",
        "llamadas",
        "estimado_usd",
        "real_usd",
        desvio.alias("desvio_usd"),
        ratio(F.lit(100) * desvio, F.col("estimado_usd"), 2, 12).alias("desvio_pct"),
    )


PRICE_DRIFT_SQL = """
with a as (
  select proveedor, modelo, date_trunc('month', timezone('UTC', creado))::date as mes, count(*)::bigint as llamadas,
         sum(estimated_cost_usd)::decimal(22,6) as estimado_usd, sum(actual_cost_usd)::decimal(22,6) as real_usd
  from costos_ia where actual_cost_usd is not null group by all
)
select proveedor, modelo, mes, llamadas, estimado_usd, real_usd, (real_usd - estimado_usd)::decimal(23,6) as desvio_usd,
  case when estimado_usd = 0 then null
       else sign(real_usd - estimado_usd) * sign(estimado_usd)
            * ((20000 * abs((real_usd - estimado_usd) * 1000000)::hugeint + abs(estimado_usd * 1000000)::hugeint)
               // (2 * abs(estimado_usd * 1000000)::hugeint)) * 0.01 end::decimal(12,2) as desvio_pct
from a
"""


def budget_status(
    costos: DataFrame,
    zone: str = BUSINESS_ZONE,
    daily_cap: Decimal = Decimal("2.00"),
    monthly_cap: Decimal = Decimal("50.00"),
    warn_pct: int = 80,
) -> DataFrame:
    """Daily and month-to-date spend against a budget, per local day with calls.

    estado is ``corte`` when the day or the month so far reaches its cap,
    ``aviso`` when either reaches ``warn_pct`` percent of it, else ``ok``. The
    running month sum is a window over the daily totals (one row per day).
    """
    daily = daily_spend(costos, zone).select("dia", F.col("gasto_usd").alias("gasto_dia"))
    month = Window.partitionBy(month_start(F.col("dia"))).orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    with_month = daily.withColumn("gasto_mes", F.sum("gasto_dia").over(month).cast("decimal(22,6)"))
    warn = Decimal(warn_pct) / Decimal(100)
    d_cap, m_cap = F.lit(daily_cap), F.lit(monthly_cap)
    d_warn, m_warn = F.lit(daily_cap * warn), F.lit(monthly_cap * warn)
    estado = (
        F.when((F.col("gasto_dia") >= d_cap) | (F.col("gasto_mes") >= m_cap), "corte")
        .when((F.col("gasto_dia") >= d_warn) | (F.col("gasto_mes") >= m_warn), "aviso")
        .otherwise("ok")
    )
    return with_month.select("dia", "gasto_dia", "gasto_mes", estado.alias("estado"))


BUDGET_STATUS_SQL = """
with d as (
  select timezone('America/Argentina/Buenos_Aires', creado)::date as dia,
         sum(coalesce(actual_cost_usd, estimated_cost_usd))::decimal(22,6) as gasto_dia
  from costos_ia group by 1
), m as (
  select dia, gasto_dia,
         sum(gasto_dia) over (partition by date_trunc('month', dia) order by dia rows between unbounded preceding and current row)::decimal(22,6) as gasto_mes
  from d
)
select dia, gasto_dia, gasto_mes,
  case when gasto_dia >= 2.00 or gasto_mes >= 50.00 then 'corte'
       when gasto_dia >= 1.60 or gasto_mes >= 40.00 then 'aviso' else 'ok' end as estado
from m
"""


# Budgets in USD by what they cover: a day, a month. Each mission type and each strategy has its own.
SCOPED_BUDGETS = {
    "global": (Decimal("2.00"), Decimal("50.00")),
    "mission_type": (Decimal("0.30"), Decimal("1.50")),
    "estrategia": (Decimal("0.20"), Decimal("1.00")),
}


def budgeted_calls(costos: DataFrame, misiones: DataFrame, budgets=SCOPED_BUDGETS, zone: str = BUSINESS_ZONE) -> DataFrame:
    """A row for each call and budget that it counts towards: the global one, its mission type's and its strategy's.

    A call without a known mission only counts towards the global budget.
    """
    kinds = misiones.select(F.col("id").alias("_m"), "mission_type", "estrategia_id")
    with_mission = costos.join(kinds, spread_nulls(F.col("mision_id"), F.col("id")).eqNullSafe(F.col("_m")), "left")
    owner = {"global": F.lit(""), "mission_type": F.col("mission_type"), "estrategia": F.col("estrategia_id")}
    limits = [
        F.when(owner[name].isNotNull(), F.struct(F.lit(name).alias("alcance"), owner[name].alias("de"), F.lit(day).alias("tope_dia"), F.lit(month).alias("tope_mes")))
        for name, (day, month) in budgets.items()
    ]
    cost = effective_cost().cast("decimal(12,6)").alias("costo_usd")
    return with_mission.select("id", "creado", cost, local_date("creado", zone).alias("dia"), F.inline(F.array_compact(F.array(*limits))))


def scope_budget_status(costos: DataFrame, misiones: DataFrame, budgets=SCOPED_BUDGETS, zone: str = BUSINESS_ZONE, warn_pct: int = 80) -> DataFrame:
    """Each budget's spend on every local day with calls, and in the month so far.

    estado is ``corte`` from a limit on, ``aviso`` from ``warn_pct`` percent of one, else ``ok``.
    """
    calls = budgeted_calls(costos, misiones, budgets, zone)
    daily = calls.groupBy("alcance", "de", "tope_dia", "tope_mes", "dia").agg(F.sum("costo_usd").cast("decimal(22,6)").alias("gasto_dia"))
    month = Window.partitionBy("alcance", "de", month_start(F.col("dia"))).orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    spent = daily.withColumn("gasto_mes", F.sum("gasto_dia").over(month).cast("decimal(22,6)"))

    def reached(percent: int) -> Column:
        return (F.col("gasto_dia") * 100 >= F.col("tope_dia") * percent) | (F.col("gasto_mes") * 100 >= F.col("tope_mes") * percent)

    estado = F.when(reached(100), "corte").when(reached(warn_pct), "aviso").otherwise("ok")
    return spent.select("alcance", F.nullif("de", F.lit("")).alias("clave"), "dia", "gasto_dia", "gasto_mes", estado.alias("estado"))


SCOPE_BUDGET_STATUS_SQL = """
with c as (
  select coalesce(actual_cost_usd, estimated_cost_usd) as costo,
         timezone('America/Argentina/Buenos_Aires', k.creado)::date as dia, m.mission_type, m.estrategia_id
  from costos_ia k left join misiones m on m.id = k.mision_id
), s as (
  select 'global' as alcance, null as clave, dia, costo, 2.00 as d, 50.00 as m from c
  union all select 'mission_type', mission_type, dia, costo, 0.30, 1.50 from c where mission_type is not null
  union all select 'estrategia', estrategia_id, dia, costo, 0.20, 1.00 from c where estrategia_id is not null
), g as (select alcance, clave, dia, d, m, sum(costo)::decimal(22,6) as gasto_dia from s group by all
), r as (select *, sum(gasto_dia) over (partition by alcance, clave, date_trunc('month', dia) order by dia)::decimal(22,6) as gasto_mes from g)
select alcance, clave, dia, gasto_dia, gasto_mes,
       case when gasto_dia >= d or gasto_mes >= m then 'corte' when gasto_dia >= 0.8 * d or gasto_mes >= 0.8 * m then 'aviso' else 'ok' end as estado
from r
"""


def calls_past_budget(costos: DataFrame, misiones: DataFrame, budgets=SCOPED_BUDGETS, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Calls made when a budget was used up already: by earlier calls of the same local day or month.

    Spend is first added up by minute, which gives what each minute starts from; only the
    calls of minutes in which a limit may be reached or exceeded are then put in order.
    """
    calls = budgeted_calls(costos, misiones, budgets, zone).withColumn("minuto", F.date_trunc("minute", "creado"))
    spent = F.coalesce("costo_usd", F.lit(0))
    scope = ["alcance", "de"]
    minutes = calls.groupBy(*scope, "tope_dia", "tope_mes", "dia", "minuto").agg(F.sum(spent).alias("gasto"), F.sum(F.greatest(spent, F.lit(0))).alias("_most"))
    earlier = Window.orderBy("minuto").rowsBetween(Window.unboundedPreceding, -1)
    before = {
        "_dia": F.coalesce(F.sum("gasto").over(earlier.partitionBy(*scope, "dia")), F.lit(0)),
        "_mes": F.coalesce(F.sum("gasto").over(earlier.partitionBy(*scope, month_start(F.col("dia")))), F.lit(0)),
    }
    may_exceed = (F.col("_dia") + F.col("_most") >= F.col("tope_dia")) | (F.col("_mes") + F.col("_most") >= F.col("tope_mes"))
    open_minutes = minutes.withColumns(before).where(may_exceed).select(*[F.col(c).alias(f"_{c}") for c in (*scope, "minuto")], "_dia", "_mes")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*scope, "minuto")]
    within = Window.partitionBy(*scope, "minuto").orderBy("creado", "id").rowsBetween(Window.unboundedPreceding, -1)
    ordered = calls.join(open_minutes, same).withColumn("_so_far", F.coalesce(F.sum(spent).over(within), F.lit(0)))
    past = (F.col("_dia") + F.col("_so_far") >= F.col("tope_dia")) | (F.col("_mes") + F.col("_so_far") >= F.col("tope_mes"))
    return ordered.where(past).groupBy("id").agg(F.sort_array(F.collect_set("alcance")).alias("alcances"), F.any_value("costo_usd").alias("costo_usd"))


CALLS_PAST_BUDGET_SQL = """
with c as (
  select k.id, k.creado, coalesce(actual_cost_usd, estimated_cost_usd) as costo,
         timezone('America/Argentina/Buenos_Aires', k.creado)::date as dia, m.mission_type, m.estrategia_id
  from costos_ia k left join misiones m on m.id = k.mision_id
), s as (
  select *, 'global' as alcance, '' as de, 2.00 as tope_dia, 50.00 as tope_mes from c
  union all select *, 'mission_type', mission_type, 0.30, 1.50 from c where mission_type is not null
  union all select *, 'estrategia', estrategia_id, 0.20, 1.00 from c where estrategia_id is not null
), r as (
  select *, sum(costo) over (partition by alcance, de, dia order by creado, id rows between unbounded preceding and 1 preceding) as del_dia,
         sum(costo) over (partition by alcance, de, date_trunc('month', dia) order by creado, id rows between unbounded preceding and 1 preceding) as del_mes
  from s
)
select id, list_sort(list(distinct alcance)) as alcances, any_value(costo)::decimal(12,6) as costo_usd
from r where del_dia >= tope_dia or del_mes >= tope_mes group by id
"""


def spend_by_mission_type(costos: DataFrame, misiones: DataFrame, zone: str = BUSINESS_ZONE) -> DataFrame:
    """Calls, spend, tokens and searches per mission type and local month.

    Calls are first reduced to one row per (mission, month), then joined to
    the missions, then rolled up by type; calls with no or an unknown mission
    fall under a null type.
    """
    per_mission = costos.groupBy("mision_id", month_start(local_date("creado", zone)).alias("mes")).agg(
        F.count(F.lit(1)).alias("llamadas"),
        F.sum(effective_cost()).alias("gasto_usd"),
        F.sum(F.col("tokens_entrada").cast("bigint") + F.col("tokens_salida").cast("bigint")).alias("tokens"),
        F.sum(F.col("busquedas_web").cast("bigint")).alias("busquedas"),
    )
    types = misiones.select(F.col("id").alias("mision_id"), "mission_type")
    return (
        per_mission.join(types, "mision_id", "left")
        .groupBy("mission_type", "mes")
        .agg(
            F.sum("llamadas").alias("llamadas"),
            F.sum("gasto_usd").cast("decimal(22,6)").alias("gasto_usd"),
            F.sum("tokens").alias("tokens"),
            F.sum("busquedas").alias("busquedas"),
        )
    )


SPEND_BY_MISSION_TYPE_SQL = """
select m.mission_type, date_trunc('month', timezone('America/Argentina/Buenos_Aires', c.creado))::date as mes,
       count(*)::bigint as llamadas, sum(coalesce(c.actual_cost_usd, c.estimated_cost_usd))::decimal(22,6) as gasto_usd,
       sum(c.tokens_entrada::bigint + c.tokens_salida::bigint)::bigint as tokens, sum(c.busquedas_web)::bigint as busquedas
from costos_ia c left join misiones m on m.id = c.mision_id
group by 1, 2
"""
