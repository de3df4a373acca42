"""Loading the four-level geography: official files and nested lists.

Provinces, districts and localities are a fixed dimension (a country has a
bounded number of places), so Spark's size check broadcasts the parent tables
to the loads, with a shuffle join beyond its threshold.
Every load is an upsert on the natural key, so loading the same files twice
changes nothing; rows whose parent is missing are returned as rejects
instead of vanishing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantera.functions.keys import fold_key
from cantera.functions.time import DEFAULT_AS_OF, instant
from cantera.operators.changes import upsert


def natural_id(kind: str, *parts: Column) -> Column:
    """A stable uuid-shaped id from a natural key, so reruns agree."""
    h = F.sha2(F.concat_ws("\u0001", F.lit(kind), *[F.coalesce(p, F.lit("")) for p in parts]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


def _first_present(df: DataFrame, *names: str) -> Column:
    """The first of several alternative header names, '' as missing."""
    present = [F.when(F.col(n) != "", F.col(n)) for n in names if n in df.columns]
    return F.coalesce(*present, F.lit(None).cast("string")) if present else F.lit(None).cast("string")


def load_districts(
    csv: DataFrame, provincias: DataFrame, partidos: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Upsert districts from the official file; return (districts, rejects).

    The province is found by its folded name (``provincia_nombre`` or
    ``provincia``); the census code is ``id`` or ``codigo``. Districts of
    Buenos Aires are ``partido``, all others ``departamento``. The key is
    (province, name); for a repeated key the greatest census code wins.
    """
    prov = provincias.select(F.col("id").alias("provincia_id"), fold_key("nombre").alias("_pk"))
    rows = csv.select(
        fold_key(_first_present(csv, "provincia_nombre", "provincia")).alias("_pk"),
        _first_present(csv, "id", "codigo").alias("codigo_indec"),
        F.col("nombre"),
    )
    joined = rows.join(prov, "_pk", "left")
    rejects = joined.where(F.col("provincia_id").isNull()).select(
        "nombre", "codigo_indec", F.lit("provincia_desconocida").alias("motivo")
    )
    incoming = joined.where(F.col("provincia_id").isNotNull()).select(
        natural_id("partido", F.col("provincia_id"), F.col("nombre")).alias("id"),
        "provincia_id",
        "codigo_indec",
        "nombre",
        F.when(F.col("_pk") == "buenos aires", "partido").otherwise("departamento").alias("tipo"),
        F.lit(None).cast("int").alias("poblacion"),
        instant(as_of).alias("creado"),
    )
    merged = upsert(
        partidos, incoming, ("provincia_id", "nombre"), ("codigo_indec", "tipo"), incoming_order=("codigo_indec", "id")
    )
    return merged, rejects


def load_localities(
    csv: DataFrame, partidos: DataFrame, localidades: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> tuple[DataFrame, DataFrame]:
    """Upsert localities from the official file; return (localities, rejects).

    The district is found by census code (``departamento_id`` or
    ``departamento``); the centroid becomes decimal(9,6) (unparsable is
    null). The key is (district, name).
    """
    parents = (
        partidos.where(F.col("codigo_indec").isNotNull())
        .groupBy(F.col("codigo_indec").alias("_dep"))
        .agg(F.max("id").alias("partido_id"))
    )
    rows = csv.select(
        _first_present(csv, "departamento_id", "departamento").alias("_dep"),
        _first_present(csv, "id").alias("codigo_indec"),
        "nombre",
        _first_present(csv, "centroide_lat").try_cast("decimal(9,6)").alias("lat"),
        _first_present(csv, "centroide_lon").try_cast("decimal(9,6)").alias("lng"),
    )
    joined = rows.join(parents, "_dep", "left")
    rejects = joined.where(F.col("partido_id").isNull()).select(
        "nombre", "codigo_indec", F.lit("departamento_desconocido").alias("motivo")
    )
    incoming = joined.where(F.col("partido_id").isNotNull()).select(
        natural_id("localidad", F.col("partido_id"), F.col("nombre")).alias("id"),
        "partido_id",
        "codigo_indec",
        "nombre",
        F.lit(None).cast("string").alias("codigo_postal"),
        "lat",
        "lng",
        F.lit(None).cast("int").alias("poblacion"),
        F.lit(None).cast("timestamp").alias("ultimo_barrido"),
        F.array().cast("array<string>").alias("tipos_barridos"),
        instant(as_of).alias("creado"),
    )
    merged = upsert(
        localidades, incoming, ("partido_id", "nombre"), ("codigo_indec", "lat", "lng"), incoming_order=("codigo_indec", "id")
    )
    return merged, rejects


def district_type(province_name: Column) -> Column:
    """District type by province: Buenos Aires has partidos, the autonomous city comunas."""
    return (
        F.when(province_name == "Buenos Aires", "partido")
        .when(province_name.contains("Autónoma"), "comuna")
        .otherwise("departamento")
    )


def flatten_geography(nested: DataFrame, provincias: DataFrame) -> DataFrame:
    """Flatten (provincia, partidos: map<district, array<locality>>) into rows.

    The province is found by folded name; rows of unknown provinces are kept
    with a null ``provincia_id`` so the caller can reject them. Returns
    provincia, provincia_id, partido, tipo and localidad (null for a district
    listed with no localities).
    """
    prov = provincias.select(F.col("id").alias("provincia_id"), fold_key("nombre").alias("_pk"))
    districts = nested.select("provincia", F.explode("partidos").alias("partido", "localidades"))
    rows = districts.select("provincia", "partido", F.explode_outer("localidades").alias("localidad"))
    return rows.withColumn("_pk", fold_key("provincia")).join(prov, "_pk", "left").select(
        "provincia", "provincia_id", "partido", district_type(F.col("provincia")).alias("tipo"), "localidad"
    )
