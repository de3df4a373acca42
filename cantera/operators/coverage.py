"""Territory coverage and sweep planning over the geography.

Geography (provinces, districts, localities and their denominators) is a fixed
dimension: a country has a bounded number of places whatever the number of
companies, so Spark's size check (the planner's estimate, then the size AQE
measures at run time) broadcasts them, and falls back to a shuffle join if a
geography ever outgrows the threshold. Companies and missions are facts:
they are reduced to one row per locality (partial, map-side aggregation) before
they meet the geography, so no fact row is ever shuffled more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera.functions.money import ratio
from cantera.functions.time import DEFAULT_AS_OF, instant

# Company states that count as verified in coverage reports.
VERIFIED_STATES = ("calificada", "cliente", "descartada")


def _company_counts(empresas: DataFrame) -> DataFrame:
    """Active and verified companies per locality (one row per localidad_id)."""
    return (
        empresas.where(F.col("localidad_id").isNotNull())
        .groupBy("localidad_id")
        .agg(
            F.count_if(F.col("activa")).alias("encontradas"),
            F.count_if(F.col("estado").isin(*VERIFIED_STATES)).alias("verificadas"),
        )
    )


def locality_coverage(
    localidades: DataFrame,
    partidos: DataFrame,
    provincias: DataFrame,
    denominadores: DataFrame,
    empresas: DataFrame,
) -> DataFrame:
    """Active companies found per locality against each source's estimate.

    One row per locality and matching denominator (locality-level, no company
    type); sources are never added together. A locality with no such source
    gives one row with null source fields. ``cobertura_pct`` is null for a
    missing or zero estimate, method ``sin_datos`` or a value of 100,000 or more
    (which the column cannot hold), and may pass 100;
    ``pendientes`` is floored at 0 and null only with no denominator.
    Localities whose district or province is missing are dropped.
    """
    places = (
        localidades.select(
            F.col("id").alias("localidad_id"),
            F.col("nombre").alias("localidad"),
            "partido_id",
            "ultimo_barrido",
            "tipos_barridos",
        )
        .join(partidos.select(F.col("id").alias("partido_id"), F.col("nombre").alias("partido"), "provincia_id"), "partido_id")
        .join(provincias.select(F.col("id").alias("provincia_id"), F.col("nombre").alias("provincia")), "provincia_id")
    )
    sources = denominadores.where(F.col("localidad_id").isNotNull() & F.col("tipo_empresa").isNull()).select(
        "localidad_id",
        F.col("cantidad").alias("estimadas"),
        "fuente_nombre",
        "fuente_fecha",
        "metodo",
        F.lit(True).alias("_has_source"),
    )
    counts = _company_counts(empresas)
    joined = places.join(sources, "localidad_id", "left").join(counts, "localidad_id", "left")
    enc = F.coalesce(F.col("encontradas"), F.lit(0))
    pct = F.when(
        F.col("estimadas").isNotNull() & (F.col("estimadas") != 0) & (F.col("metodo") != "sin_datos"),
        ratio(F.lit(100) * enc, F.col("estimadas"), 2, 7),
    )
    pend = F.when(F.col("_has_source"), F.greatest(F.col("estimadas") - enc, F.lit(0)).cast("int"))
    return joined.select(
        "localidad_id",
        "localidad",
        "partido",
        "provincia",
        "ultimo_barrido",
        "tipos_barridos",
        "estimadas",
        "fuente_nombre",
        "fuente_fecha",
        "metodo",
        enc.alias("encontradas"),
        F.coalesce(F.col("verificadas"), F.lit(0)).alias("verificadas"),
        pct.alias("cobertura_pct"),
        pend.alias("pendientes"),
    )


LOCALITY_COVERAGE_SQL = """
with counts as (
  select localidad_id,
         count(*) filter (where activa) as encontradas,
         count(*) filter (where estado in ('calificada','cliente','descartada')) as verificadas
  from empresas where localidad_id is not null group by localidad_id
), src as (
  select localidad_id, cantidad, fuente_nombre, fuente_fecha, metodo
  from denominadores where localidad_id is not null and tipo_empresa is null
)
select l.id as localidad_id, l.nombre as localidad, pa.nombre as partido, pr.nombre as provincia,
       l.ultimo_barrido, l.tipos_barridos, s.cantidad as estimadas, s.fuente_nombre, s.fuente_fecha, s.metodo,
       coalesce(c.encontradas, 0)::bigint as encontradas, coalesce(c.verificadas, 0)::bigint as verificadas,
       case when s.cantidad is null or s.cantidad = 0 or s.metodo = 'sin_datos' then null
            else cast(sign(s.cantidad) * ((20000 * coalesce(c.encontradas, 0) + abs(s.cantidad)) // (2 * abs(s.cantidad))) as decimal(18,0)) * 0.01
       end::decimal(7,2) as cobertura_pct,
       case when s.localidad_id is null then null
            else greatest(s.cantidad - coalesce(c.encontradas, 0), 0) end::integer as pendientes
from localidades l
join partidos pa on pa.id = l.partido_id
join provincias pr on pr.id = pa.provincia_id
left join src s on s.localidad_id = l.id
left join counts c on c.localidad_id = l.id
"""


def coverage_by_district(
    localidades: DataFrame,
    partidos: DataFrame,
    provincias: DataFrame,
    denominadores: DataFrame,
    empresas: DataFrame,
) -> DataFrame:
    """Locality coverage rolled up to districts, provinces and a grand total.

    ``estimadas`` sums, over an area's localities, the greatest locality-level
    estimate with no company type and a method other than ``sin_datos``; it is
    null when no locality of the area has one. Companies without a locality
    count nowhere.
    """
    best_source = (
        denominadores.where(
            F.col("localidad_id").isNotNull() & F.col("tipo_empresa").isNull() & (F.col("metodo") != "sin_datos")
        )
        .groupBy("localidad_id")
        .agg(F.max("cantidad").alias("estimada"))
    )
    per_locality = (
        localidades.select(F.col("id").alias("localidad_id"), "partido_id", "ultimo_barrido")
        .join(best_source, "localidad_id", "left")
        .join(_company_counts(empresas).select("localidad_id", "encontradas"), "localidad_id", "left")
    )
    areas = (
        provincias.select(F.col("id").alias("provincia_id"))
        .join(partidos.select(F.col("id").alias("partido_id"), "provincia_id"), "provincia_id", "left")
        .join(per_locality, "partido_id", "left")
    )
    rolled = areas.rollup("provincia_id", "partido_id").agg(
        F.grouping_id().alias("_level"),
        F.count("localidad_id").alias("localidades"),
        F.count("ultimo_barrido").alias("barridas"),
        F.coalesce(F.sum("encontradas"), F.lit(0)).alias("encontradas"),
        F.sum("estimada").alias("estimadas"),
    )
    nivel = F.when(F.col("_level") == 0, "partido").when(F.col("_level") == 1, "provincia").otherwise("total")
    area_id = F.when(F.col("_level") == 0, F.col("partido_id")).when(F.col("_level") == 1, F.col("provincia_id"))
    return rolled.where(~((F.col("_level") == 0) & F.col("partido_id").isNull())).select(
        nivel.alias("nivel"),
        area_id.alias("area_id"),
        "localidades",
        "barridas",
        F.col("encontradas").cast("bigint").alias("encontradas"),
        F.col("estimadas").cast("bigint").alias("estimadas"),
    )


COVERAGE_BY_DISTRICT_SQL = """
with best as (
  select localidad_id, max(cantidad) as estimada from denominadores
  where localidad_id is not null and tipo_empresa is null and metodo <> 'sin_datos' group by localidad_id
), enc as (
  select localidad_id, count(*) filter (where activa) as encontradas
  from empresas where localidad_id is not null group by localidad_id
), loc as (
  select l.id as localidad_id, l.partido_id, l.ultimo_barrido, b.estimada, e.encontradas
  from localidades l left join best b on b.localidad_id = l.id left join enc e on e.localidad_id = l.id
), areas as (
  select pr.id as provincia_id, pa.id as partido_id, loc.* exclude (partido_id)
  from provincias pr left join partidos pa on pa.provincia_id = pr.id left join loc on loc.partido_id = pa.id
)
select 'partido' as nivel, partido_id as area_id, count(localidad_id)::bigint as localidades,
       count(ultimo_barrido)::bigint as barridas, coalesce(sum(encontradas), 0)::bigint as encontradas,
       sum(estimada)::bigint as estimadas
from areas where partido_id is not null group by partido_id
union all
select 'provincia', provincia_id, count(localidad_id), count(ultimo_barrido), coalesce(sum(encontradas), 0), sum(estimada)
from areas group by provincia_id
union all
select 'total', null, count(localidad_id), count(ultimo_barrido), coalesce(sum(encontradas), 0), sum(estimada)
from areas
"""


def sweep_status(
    localidades: DataFrame,
    partidos: DataFrame,
    misiones: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    stale_days: int = 90,
    min_types: int = 5,
) -> DataFrame:
    """Label each locality's sweep state; the first rule that applies wins.

    en_ejecucion: a running mission targets it; nunca: never swept; vencido:
    swept before ``as_of - stale_days`` (exactly that old is not stale);
    completo: at least ``min_types`` sweep types (repeats count); else parcial.
    """
    running = (
        misiones.where((F.col("estado") == "en_ejecucion") & F.col("localidad_id").isNotNull())
        .select(F.col("localidad_id").alias("id"))
        .distinct()
        .withColumn("_running", F.lit(True))
    )
    tipos = F.size("tipos_barridos")
    cutoff = instant(as_of) - F.make_dt_interval(F.lit(stale_days))
    estado = (
        F.when(F.col("_running"), "en_ejecucion")
        .when(F.col("ultimo_barrido").isNull(), "nunca")
        .when(F.col("ultimo_barrido") < cutoff, "vencido")
        .when(tipos >= min_types, "completo")
        .otherwise("parcial")
    )
    return (
        localidades.join(partidos.select(F.col("id").alias("partido_id")), "partido_id", "left_semi")
        .join(running, "id", "left")
        .select(
            F.col("id").alias("localidad_id"),
            "nombre",
            "ultimo_barrido",
            tipos.alias("tipos"),
            estado.alias("estado_barrido"),
        )
    )


SWEEP_STATUS_SQL = """
with running as (
  select distinct localidad_id from misiones where estado = 'en_ejecucion' and localidad_id is not null
)
select l.id as localidad_id, l.nombre, l.ultimo_barrido, len(l.tipos_barridos)::integer as tipos,
  case when r.localidad_id is not null then 'en_ejecucion'
       when l.ultimo_barrido is null then 'nunca'
       when l.ultimo_barrido < timestamptz '2025-07-01 00:00:00+00' - interval 90 day then 'vencido'
       when len(l.tipos_barridos) >= 5 then 'completo'
       else 'parcial' end as estado_barrido
from localidades l
left join running r on r.localidad_id = l.id
where exists (select 1 from partidos p where p.id = l.partido_id)
"""


def geography_census(provincias: DataFrame, partidos: DataFrame, localidades: DataFrame) -> DataFrame:
    """Districts and localities per province, zeros kept, most localities first."""
    return (
        provincias.select(F.col("id").alias("provincia_id"), F.col("nombre").alias("provincia"))
        .join(partidos.select(F.col("id").alias("partido_id"), "provincia_id"), "provincia_id", "left")
        .join(localidades.select(F.col("id").alias("localidad_id"), "partido_id"), "partido_id", "left")
        .groupBy("provincia_id", "provincia")
        .agg(
            F.count_distinct("partido_id").alias("departamentos"),
            F.count("localidad_id").alias("localidades"),
        )
        .orderBy(F.col("localidades").desc())
        .select("provincia", "departamentos", "localidades")
    )


GEOGRAPHY_CENSUS_SQL = """
select pr.nombre as provincia, count(distinct pa.id)::bigint as departamentos, count(l.id)::bigint as localidades
from provincias pr left join partidos pa on pa.provincia_id = pr.id left join localidades l on l.partido_id = pa.id
group by pr.id, pr.nombre order by localidades desc
"""


def stalest_localities(localidades: DataFrame, k: int = 100) -> DataFrame:
    """The k localities most in need of a sweep: never swept first, then oldest."""
    order = [F.col("ultimo_barrido").asc_nulls_first(), F.col("id").asc()]
    top = localidades.select("id", "nombre", "ultimo_barrido").orderBy(*order).limit(k)
    # The window below sees at most k rows: the top-k above is computed first.
    return top.select(
        F.col("id").alias("localidad_id"),
        "nombre",
        "ultimo_barrido",
        F.row_number().over(Window.orderBy(*order)).alias("rango"),
    )


STALEST_LOCALITIES_SQL = """
select id as localidad_id, nombre, ultimo_barrido,
       row_number() over (order by ultimo_barrido asc nulls first, id asc)::integer as rango
from localidades order by ultimo_barrido asc nulls first, id asc limit 100
"""

def coverage_gaps(coverage: DataFrame, k: int = 100) -> DataFrame:
    """The k localities with the most firms still to find, for planning discovery.

    ``coverage`` is the per-locality, per-source coverage. Sources whose
    method is ``sin_datos`` are ignored; each locality keeps the source that
    leaves the most firms to find (ties by source name), and localities are
    ranked by that count, then id. The per-locality pick is a window over a
    locality's few sources; the top-k is a distributed ordered take and the
    rank is numbered over at most k rows.
    """
    per_place = Window.partitionBy("localidad_id").orderBy(F.col("pendientes").desc(), F.col("fuente_nombre").asc())
    best = (
        coverage.where((F.col("pendientes") > 0) & (F.col("metodo") != "sin_datos"))
        .withColumn("_r", F.row_number().over(per_place))
        .where(F.col("_r") == 1)
    )
    order = [F.col("pendientes").desc(), F.col("localidad_id").asc()]
    cols = ["localidad_id", "localidad", "partido", "provincia", "fuente_nombre", "estimadas", "encontradas", "pendientes", "cobertura_pct"]
    top = best.select(*cols).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rango"), *cols)


COVERAGE_GAPS_SQL = f"""
with c as ({LOCALITY_COVERAGE_SQL}),
b as (
  select *, row_number() over (partition by localidad_id order by pendientes desc, fuente_nombre asc) as r
  from c where pendientes > 0 and metodo <> 'sin_datos'
)
select row_number() over (order by pendientes desc, localidad_id asc)::integer as rango,
       localidad_id, localidad, partido, provincia, fuente_nombre, estimadas, encontradas, pendientes, cobertura_pct
from b where r = 1
order by pendientes desc, localidad_id asc
limit 100
"""


# Tables counted by the census, in report order.
CENSUS_TABLES = (
    "provincias",
    "partidos",
    "localidades",
    "denominadores",
    "empresas",
    "misiones",
    "hallazgos",
    "evidencias",
    "senales",
    "costos_ia",
)


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact row counts of several tables in one row, in a single pass.

    Each table contributes only a table tag and one flag column, so the scans
    read almost no data; one aggregation counts everything.
    """
    flags = {"empresas": F.col("activa"), "misiones": F.col("estado") == "pendiente"}
    tagged = None
    for name in CENSUS_TABLES:
        part = tables[name].select(
            F.lit(name).alias("_t"), (flags[name] if name in flags else F.lit(False)).alias("_f")
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    aggs = [F.count_if(F.col("_t") == name).alias(f"n_{name}") for name in CENSUS_TABLES]
    aggs.append(F.count_if((F.col("_t") == "empresas") & F.col("_f")).alias("n_empresas_activas"))
    aggs.append(F.count_if((F.col("_t") == "misiones") & F.col("_f")).alias("n_misiones_pendientes"))
    return tagged.agg(*aggs)


TABLE_CENSUS_SQL = """
select (select count(*) from provincias) as n_provincias, (select count(*) from partidos) as n_partidos,
       (select count(*) from localidades) as n_localidades, (select count(*) from denominadores) as n_denominadores,
       (select count(*) from empresas) as n_empresas, (select count(*) from misiones) as n_misiones,
       (select count(*) from hallazgos) as n_hallazgos, (select count(*) from evidencias) as n_evidencias,
       (select count(*) from senales) as n_senales, (select count(*) from costos_ia) as n_costos_ia,
       (select count(*) from empresas where activa) as n_empresas_activas,
       (select count(*) from misiones where estado = 'pendiente') as n_misiones_pendientes
"""
