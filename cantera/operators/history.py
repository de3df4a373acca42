"""The company history: writing changes to it as JSON values, and undoing enrichments from it."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cantera.functions.time import DEFAULT_AS_OF, instant
from cantera.operators.geography import natural_id
from cantera.operators.quality import COMPANY_STATES
from cantera.session import durable

#: Fields whose enrichments can be undone.
UNDONE_FIELDS = ("telefono", "email", "web", "direccion", "responsable", "estado", "localidad_id")


def json_value(value: Column) -> Column:
    """A single value as JSON text; null as ``null``."""
    listed = F.to_json(F.array(value), {"ignoreNullFields": "false"})
    return F.substring(listed, F.lit(2), F.length(listed) - 2)


def value_of(text: str, kind: str) -> Column:
    """The value that ``json_value`` wrote."""
    return F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), f"v {kind}")["v"]


def history_rows(rows: DataFrame, schema: StructType, tipo: str, as_of: dt.datetime, action: str | None = None) -> DataFrame:
    """Rows of the company history, of the kind ``tipo``, written by the system at ``as_of``.

    ``rows`` has empresa_id and any of texto, campo, valor_antes and valor_despues; these and
    the ``action`` (by default the kind) make the id, so that a repeated run writes the same rows.
    """
    parts = [F.col(c) for c in ("empresa_id", "texto", "campo") if c in rows.columns]
    values = {
        "id": natural_id(action or tipo, *parts, F.lit(as_of.isoformat())),
        "tipo": F.lit(tipo),
        "actor_tipo": F.lit("sistema"),
        "creado": instant(as_of),
    }

    def column(name: str) -> Column:
        return values[name] if name in values else F.col(name) if name in rows.columns else F.lit(None)

    return rows.select(*[column(f.name).cast(f.dataType).alias(f.name) for f in schema])


def field_changes(rows: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """One row per field of ``rows`` (by ``id``) whose new value differs: empresa_id, campo, valor_antes, valor_despues."""
    changes = [
        F.when(~F.col(c).eqNullSafe(new), F.struct(F.lit(c).alias("campo"), json_value(F.col(c)).alias("valor_antes"), json_value(new).alias("valor_despues")))
        for c, new in fields.items()
    ]
    return rows.select(F.col("id").alias("empresa_id"), F.inline(F.array_compact(F.array(*changes))))


def enrichments_since(historial: DataFrame, t: dt.datetime, fields: tuple[str, ...] = UNDONE_FIELDS) -> DataFrame:
    """What each company's field held before its latest run of enrichments, none of them before ``t``.

    A field whose last change is anything else gives no row. The last other change is found
    first, so that a long history is reduced in every task and never gathered in one.
    """
    at = F.struct("creado", "id")
    recent = (F.col("tipo") == "enriquecimiento") & (F.col("creado") >= instant(t))
    rows = historial.where(F.col("campo").isin(*fields))
    last = rows.where(~F.coalesce(recent, F.lit(False))).groupBy(F.col("empresa_id").alias("_e"), F.col("campo").alias("_c")).agg(F.max(at).alias("_last"))
    after = rows.where(recent).join(last, F.col("empresa_id").eqNullSafe(F.col("_e")) & F.col("campo").eqNullSafe(F.col("_c")), "left")
    return after.where(F.col("_last").isNull() | (at > F.col("_last"))).groupBy("empresa_id", "campo").agg(F.min_by("valor_antes", at).alias("valor_antes"))


@dataclass(frozen=True)
class Undone:
    """Companies with fields undone: ``report`` lists them, ``log`` has a history row for each
    field, ``refused`` the values (with ``motivo``) that no field can take."""

    empresas: DataFrame
    report: DataFrame
    log: DataFrame
    refused: DataFrame


def undo_enrichments(empresas: DataFrame, historial: DataFrame, localidades: DataFrame, t: dt.datetime, as_of: dt.datetime = DEFAULT_AS_OF) -> Undone:
    """Give fields back what they held before all enrichments since ``t``, unless changed otherwise afterwards.

    Refused are values that aren't JSON text or null, unknown states and unknown localities.
    """
    found = enrichments_since(historial, t).join(empresas.select(F.col("id").alias("empresa_id")), "empresa_id", "left_semi")
    parsed = F.try_parse_json(F.coalesce("valor_antes", F.lit("null")))
    values = found.withColumns({"_kind": F.schema_of_variant(parsed), "valor": F.try_variant_get(parsed, "$", "string")})
    places = localidades.select(F.col("id").alias("_place"))
    place = F.when(F.col("campo") == "localidad_id", F.col("valor"))
    reason = (
        F.when(~F.coalesce(F.col("_kind").isin("STRING", "VOID"), F.lit(False)), "no_es_texto")
        .when((F.col("campo") == "estado") & ~F.coalesce(F.col("valor").isin(*COMPANY_STATES), F.lit(False)), "estado_invalido")
        .when(place.isNotNull() & F.col("_place").isNull(), "localidad_desconocida")
    )
    judged = durable(values.join(places, place == F.col("_place"), "left").select("empresa_id", "campo", "valor_antes", "valor", reason.alias("motivo")))
    undone = judged.where("motivo is null").groupBy("empresa_id").agg(F.map_from_entries(F.collect_list(F.struct("campo", "valor"))).alias("_old"))
    joined = empresas.join(undone, F.col("id") == F.col("empresa_id"), "left").drop("empresa_id")
    old = {c: F.when(F.map_contains_key("_old", c), F.try_element_at("_old", F.lit(c))).otherwise(F.col(c)) for c in UNDONE_FIELDS}
    touched = durable(joined.where(F.col("_old").isNotNull()))
    stamp = F.when(F.col("_old").isNotNull(), instant(as_of)).otherwise(F.col("actualizado"))
    now = F.inline(F.transform(F.map_keys("_old"), lambda c: F.struct(c.alias("campo"))))
    current = F.create_map(*[x for c in UNDONE_FIELDS for x in (F.lit(c), json_value(F.col(c)))])
    new = F.create_map(*[x for c in UNDONE_FIELDS for x in (F.lit(c), json_value(old[c]))])
    logged = touched.select(F.col("id").alias("empresa_id"), current.alias("_now"), new.alias("_new"), now).select(
        "empresa_id", "campo", F.col("_now")[F.col("campo")].alias("valor_antes"), F.col("_new")[F.col("campo")].alias("valor_despues")
    )
    return Undone(
        joined.withColumns(old | {"actualizado": stamp}).select(*empresas.columns),
        touched.select("id", F.sort_array(F.map_keys("_old")).alias("deshechos"), *[v.alias(c) for c, v in old.items()]),
        history_rows(logged, historial.schema, "cambio_campo", as_of, "deshacer"),
        judged.where("motivo is not null").select("empresa_id", "campo", "valor_antes", "motivo"),
    )
