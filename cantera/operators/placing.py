"""Place companies without a locality by what their findings say about where they are."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cantera.functions.keys import fold_key
from cantera.functions.time import DEFAULT_AS_OF, instant
from cantera.operators.history import field_changes, history_rows
from cantera.session import durable

PLACE = ("localidad_id", "partido_id", "provincia_id")


def read_places(texts: DataFrame, localidades: DataFrame, partidos: DataFrame, provincias: DataFrame) -> DataFrame:
    """The only locality that each free text (``texto``: "locality, province") fits; other texts give no row.

    The text before the first comma is the locality, that after the last comma the province;
    without a province, any one fits.
    """
    known = (
        localidades.select(F.col("id").alias("localidad_id"), "partido_id", fold_key("nombre").alias("_l"))
        .join(partidos.select(F.col("id").alias("partido_id"), "provincia_id"), "partido_id")
        .join(provincias.select(F.col("id").alias("provincia_id"), fold_key("nombre").alias("_p")), "provincia_id")
    )
    province = F.when(F.col("texto").contains(","), F.substring_index("texto", ",", -1))
    read = texts.select("texto", fold_key(F.substring_index("texto", ",", 1)).alias("_locality"), fold_key(province).alias("_province"))
    fits = read.where("_locality <> ''").join(known, (F.col("_locality") == F.col("_l")) & ((F.col("_province") == "") | (F.col("_province") == F.col("_p"))))
    return fits.groupBy("texto").agg(F.count("*").alias("_n"), *[F.any_value(c).alias(c) for c in PLACE]).where("_n = 1").drop("_n")


@dataclass(frozen=True)
class Placed:
    """``places`` has a row for each company placed, ``log`` one for each field that this changed."""

    places: DataFrame
    empresas: DataFrame
    log: DataFrame


def place_companies(
    empresas: DataFrame,
    hallazgos: DataFrame,
    localidades: DataFrame,
    partidos: DataFrame,
    provincias: DataFrame,
    history: StructType,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> Placed:
    """Let the accepted and duplicate findings of each company without a locality vote for one.

    A finding's vote counts if its text fits a single locality, which lies in the company's
    own district and province where these are known. Companies whose vote is tied stay as they are.
    """
    lost = empresas.where("localidad_id is null").select(F.col("id").alias("_company"), F.col("partido_id").alias("_partido"), F.col("provincia_id").alias("_provincia"), "origen_hallazgo_id")
    findings = hallazgos.where(F.col("estado").isin("aceptado", "duplicado") & F.col("localidad_cruda").isNotNull()).select("id", "empresa_id", F.col("localidad_cruda").alias("texto"))
    named = findings.where("empresa_id is not null").join(lost, F.col("empresa_id") == F.col("_company"))
    # a finding that names the company as well as founding it counts once
    founding = findings.join(lost.where("origen_hallazgo_id is not null"), (F.col("id") == F.col("origen_hallazgo_id")) & ~F.col("empresa_id").eqNullSafe(F.col("_company")))
    owned = ["_company", "_partido", "_provincia", "texto"]
    said = durable(named.select(*owned).unionByName(founding.select(*owned)).groupBy(*owned).agg(F.count("*").alias("_times")))
    places = read_places(said.select("texto").distinct(), localidades, partidos, provincias)
    own = F.coalesce(F.col("_partido") == F.col("partido_id"), F.lit(True)) & F.coalesce(F.col("_provincia") == F.col("provincia_id"), F.lit(True))
    votes = said.join(places, "texto").where(own).groupBy("_company", *PLACE).agg(F.sum("_times").alias("votos"))
    # a company has one row per locality at most here, so its ranking is small
    ranked = votes.groupBy("_company").agg(F.sort_array(F.collect_list(F.struct("votos", *PLACE)), asc=False).alias("_r"))
    first, second = F.get("_r", F.lit(0)), F.get("_r", F.lit(1))
    won = durable(
        ranked.where(second.isNull() | (first["votos"] > second["votos"])).select("_company", *[first[c].alias(f"_{c}") for c in PLACE], first["votos"].alias("votos"))
    )
    joined = empresas.join(won, F.col("id") == F.col("_company"), "left")
    placed = F.col("_company").isNotNull()
    new = {c: F.coalesce(f"_{c}", c) for c in PLACE} | {"geo_precision": F.when(placed, "localidad").otherwise(F.col("geo_precision"))}
    return Placed(
        won.select(F.col("_company").alias("id"), *[F.col(f"_{c}").alias(c) for c in PLACE], "votos"),
        joined.withColumns(new | {"actualizado": F.when(placed, instant(as_of)).otherwise(F.col("actualizado"))}).select(*empresas.columns),
        history_rows(field_changes(joined.where(placed), new), history, "enriquecimiento", as_of),
    )


PLACE_COMPANIES_SQL = """
with k as (
  select l.id as localidad_id, p.id as partido_id, v.id as provincia_id,
         trim(regexp_replace(regexp_replace(strip_accents(lower(l.nombre)), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) as lk,
         trim(regexp_replace(regexp_replace(strip_accents(lower(v.nombre)), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) as pk
  from localidades l join partidos p on p.id = l.partido_id join provincias v on v.id = p.provincia_id
), h as (
  select *, trim(regexp_replace(regexp_replace(strip_accents(lower(split_part(localidad_cruda, ',', 1))), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) as lk,
         case when contains(localidad_cruda, ',') then
         trim(regexp_replace(regexp_replace(strip_accents(lower(split_part(localidad_cruda, ',', -1))), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) else '' end as pk
  from hallazgos where estado in ('aceptado', 'duplicado') and localidad_cruda is not null
), f as (
  select h.id, h.empresa_id, any_value(k.localidad_id) as localidad_id, any_value(k.partido_id) as partido_id, any_value(k.provincia_id) as provincia_id
  from h join k on k.lk = h.lk and (h.pk = '' or h.pk = k.pk) where h.lk <> '' group by h.id, h.empresa_id having count(*) = 1
), v as (
  select e.id, f.localidad_id, f.partido_id, f.provincia_id, count(*) as votos
  from empresas e join f on f.empresa_id = e.id or f.id = e.origen_hallazgo_id
  where e.localidad_id is null and coalesce(e.partido_id = f.partido_id, true) and coalesce(e.provincia_id = f.provincia_id, true)
  group by all
), m as (select *, max(votos) over (partition by id) as most from v)
select id, any_value(localidad_id) as localidad_id, any_value(partido_id) as partido_id, any_value(provincia_id) as provincia_id, any_value(votos)::bigint as votos
from m where votos = most group by id having count(*) = 1
"""
