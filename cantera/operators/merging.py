"""Merge companies that are one firm into its earliest one, and take merges apart again.

A merge rewrites the companies and every reference to them, and logs enough to undo it:
each absorbed company's whole row, each field of the survivor that changed, and each
reference that moved. Undoing works from what the merge wrote and this log alone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantera.functions.keys import js_trim, site_key
from cantera.functions.time import DEFAULT_AS_OF, instant
from cantera.operators.firms import _typed, verified_cuit
from cantera.operators.groups import group_records
from cantera.operators.history import field_changes, history_rows, json_value, value_of
from cantera.operators.matching import spread_nulls
from cantera.session import durable

#: Columns that name a company, by table.
COMPANY_REFERENCES = {
    "empresa_historial": ("empresa_id",),
    "hallazgos": ("empresa_id", "candidato_de"),
    "senales": ("empresa_id",),
    "misiones": ("empresa_id",),
}
#: Fields that a survivor takes from the companies it absorbs, where it has none.
FILLED = ("email", "telefono", "web")
CHANGED = (*FILLED, "veces_encontrada")
#: Images are JSON text that gives each value back exactly.
IMAGE = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


@dataclass(frozen=True)
class Merged:
    """The tables after a merge or its undoing.

    ``tables`` holds the companies and the referring tables, ``log`` the rows added to the
    company history, and ``moves`` the references that moved: tabla, columna, fila, antes, despues.
    """

    tables: dict[str, DataFrame]
    log: DataFrame
    moves: DataFrame


def same_firm(empresas: DataFrame) -> DataFrame:
    """For each company of a firm of two or more, the earliest (``superviviente``).

    Companies are one firm if they share a verified tax id, a domain or an official id,
    directly or through others.
    """
    official = _typed("oficial", F.col("identificador_oficial"))
    claves = F.array_compact(F.array(_typed("cuit", verified_cuit()), _typed("dominio", site_key("web")), official))
    records = empresas.select("id", "fecha_alta", claves.alias("claves")).where(F.size("claves") > 0)
    grouped = durable(group_records(records).select("id", "fecha_alta", "grupo"))
    firms = grouped.groupBy(F.col("grupo").alias("_g")).agg(F.min(F.struct("fecha_alta", "id")).alias("_first"), F.count("*").alias("_n"))
    return grouped.join(firms.where("_n > 1"), F.col("grupo").eqNullSafe(F.col("_g"))).select("id", F.col("_first.id").alias("superviviente"))


def repoint(table: DataFrame, columns: tuple[str, ...], owners: DataFrame) -> DataFrame:
    """Let ``columns`` name each company's ``superviviente``; the old values stay in ``_antes_<column>``."""
    for column in columns:
        to = owners.select(F.col("id").alias("_old"), F.col("superviviente").alias("_new"))
        table = (
            table.join(to, spread_nulls(F.col(column), F.col("id")).eqNullSafe(F.col("_old")), "left")
            .withColumn(f"_antes_{column}", F.col("_old"))
            .withColumn(column, F.coalesce("_new", column))
            .drop("_old", "_new")
        )
    return table


def merge_companies(tables: Mapping[str, DataFrame], as_of: dt.datetime = DEFAULT_AS_OF) -> Merged:
    """Merge the companies of each firm into its earliest one.

    The survivor keeps its own values; where it has no email, telephone or web, it takes
    that of the earliest other company that has one.
    """
    empresas = tables["empresas"]
    owners = durable(same_firm(empresas))
    absorbed = owners.where("id <> superviviente")
    members = empresas.join(owners, "id")
    order = F.struct("fecha_alta", "id")
    filled = [F.min_by(c, F.when(js_trim(c) != "", order)).alias(c) for c in FILLED]
    total = F.sum("veces_encontrada").cast(empresas.schema["veces_encontrada"].dataType).alias("veces_encontrada")
    image = F.to_json(F.struct(*empresas.columns), IMAGE)
    survivors = members.groupBy("superviviente").agg(*filled, total)
    new = durable(survivors.select(F.col("superviviente").alias("_s"), *[F.col(c).alias(f"_{c}") for c in CHANGED]))

    joined = empresas.join(absorbed.select("id"), "id", "left_anti").join(new, F.col("id") == F.col("_s"), "left")
    merges = F.col("_s").isNotNull()
    companies = joined.withColumns({c: F.when(merges, F.col(f"_{c}")).otherwise(F.col(c)) for c in CHANGED} | {"actualizado": F.when(merges, instant(as_of)).otherwise(F.col("actualizado"))})
    kept = joined.where(merges)
    stamp = kept.select(F.col("id").alias("empresa_id"), F.lit("actualizado").alias("campo"), json_value(F.date_format("actualizado", IMAGE["timestampFormat"])).alias("valor_antes"), F.lit(None).cast("string").alias("valor_despues"))
    fields = field_changes(kept, {c: F.col(f"_{c}") for c in CHANGED}).unionByName(stamp).withColumn("texto", F.lit("valor propio"))
    images = members.where("id <> superviviente").select(
        F.col("superviviente").alias("empresa_id"), F.col("id").alias("texto"), F.lit(None).cast("string").alias("campo"), image.alias("valor_antes"), F.lit(None).cast("string").alias("valor_despues")
    )
    log = durable(history_rows(images.unionByName(fields), tables["empresa_historial"].schema, "fusion", as_of))

    after, moves = {"empresas": companies.select(*empresas.columns)}, []
    for name, columns in COMPANY_REFERENCES.items():
        moved = repoint(tables[name], columns, absorbed)
        after[name] = moved.select(*tables[name].columns)
        refs = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(f"_antes_{c}").alias("antes"), F.col(c).alias("despues")) for c in columns])
        moves.append(moved.select(F.lit(name).alias("tabla"), F.col("id").alias("fila"), F.inline(refs)).where("antes is not null"))
    after["empresa_historial"] = after["empresa_historial"].unionByName(log)
    every = moves[0]
    for part in moves[1:]:
        every = every.unionByName(part)
    return Merged(after, log, durable(every))


def merge_report(merged: Merged) -> DataFrame:
    """One row for each survivor: how many companies it absorbed, its values now, and the references that moved to it."""
    survivors = merged.log.where("campo is null").groupBy("empresa_id").agg(F.count("*").alias("absorbidas"))
    tables = {"historial": "empresa_historial", "hallazgos": "hallazgos", "senales": "senales", "misiones": "misiones"}
    moved = merged.moves.where("columna = 'empresa_id'").groupBy("despues").agg(*[F.count_if(F.col("tabla") == t).alias(c) for c, t in tables.items()])
    values = merged.tables["empresas"].select("id", *CHANGED)
    return (
        survivors.join(values, F.col("id") == F.col("empresa_id"))
        .join(moved, F.col("id") == F.col("despues"), "left")
        .select("id", "absorbidas", F.col("veces_encontrada").cast("long").alias("veces_encontrada"), *FILLED, *[F.coalesce(c, F.lit(0)).alias(c) for c in tables])
    )


def unsupported_merges(merged: Merged) -> DataFrame:
    """Survivors (``id``) of merged firms in which no two companies share a verified tax id."""
    schema = merged.tables["empresas"].schema
    absorbed = merged.log.where("campo is null").select("empresa_id", F.from_json("valor_antes", schema, IMAGE).alias("e")).select("empresa_id", "e.*")
    firms = absorbed.select("empresa_id").distinct()
    own = merged.tables["empresas"].join(firms, F.col("id") == F.col("empresa_id"))
    cuits = absorbed.unionByName(own).select("empresa_id", verified_cuit().alias("cuit")).where("cuit is not null")
    supported = cuits.groupBy("empresa_id", "cuit").count().where("count > 1")
    return firms.join(supported, "empresa_id", "left_anti").select(F.col("empresa_id").alias("id"))


def undo_merges(merged: Merged, survivors: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> Merged:
    """Restore the companies that the given survivors absorbed, the survivors' own values and all references.

    A reference goes back only if it still names the survivor. Undone merges leave the
    result's ``moves``, so undoing them again changes nothing; the history keeps what the merge logged.
    """
    empresas = merged.tables["empresas"]
    undone = durable(merged.log.join(survivors.select(F.col("id").alias("empresa_id")), "empresa_id", "left_semi"))
    still = durable(merged.moves.join(survivors.select(F.col("id").alias("despues")), "despues", "left_semi"))
    restored = durable(undone.where("campo is null").select(F.from_json("valor_antes", empresas.schema, IMAGE).alias("e")).select("e.*"))
    restored = restored.join(empresas.select("id"), "id", "left_anti").select(*empresas.columns)

    types = {c: empresas.schema[c].dataType.simpleString() for c in (*CHANGED, "actualizado")}
    old = undone.where("campo is not null").groupBy(F.col("empresa_id").alias("_s")).agg(
        *[F.max(F.when(F.col("campo") == c, F.struct("valor_antes"))).alias(f"_{c}") for c in types]
    )
    joined = empresas.join(old, F.col("id") == F.col("_s"), "left")

    def before(column: str) -> Column:
        text = value_of(f"_{column}.valor_antes", "string" if column == "actualizado" else types[column])
        value = F.to_timestamp(text, IMAGE["timestampFormat"]) if column == "actualizado" else text
        return F.when(F.col(f"_{column}").isNotNull(), value).otherwise(F.col(column))

    companies = joined.withColumns({c: before(c) for c in types}).select(*empresas.columns)
    entry = restored.select(F.col("id").alias("empresa_id"), F.lit("restaurada").alias("texto"), F.lit(None).cast("string").alias("campo"))
    log = durable(history_rows(entry, merged.tables["empresa_historial"].schema, "fusion", as_of, "separacion"))

    after = {"empresas": companies.unionByName(restored)}
    for name, columns in COMPANY_REFERENCES.items():
        table = merged.tables[name]
        for column in columns:
            back = still.where((F.col("tabla") == name) & (F.col("columna") == column)).select(F.col("fila").alias("_row"), "antes", "despues")
            here = (F.col("id") == F.col("_row")) & (F.col(column) == F.col("despues"))
            table = table.join(back, here, "left").withColumn(column, F.coalesce("antes", column)).drop("_row", "antes", "despues")
        after[name] = table.select(*merged.tables[name].columns)
    after["empresa_historial"] = after["empresa_historial"].unionByName(log)
    kept = merged.moves.join(survivors.select(F.col("id").alias("despues")), "despues", "left_anti").select(*merged.moves.columns)
    return Merged(after, log, kept)
