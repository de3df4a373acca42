"""Change data: audit diffs, history as of a time, upserts and cascading deletes.

The store logged every write with a trigger and changed rows in place. Here a
change is a new snapshot: ``audit_changes`` diffs two snapshots into audit
rows, ``upsert`` and ``insert_missing`` build the next snapshot from incoming
rows, and ``cascade_delete`` builds the snapshots left after a delete.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantera.functions.time import DEFAULT_AS_OF, instant
from cantera.operators.matching import spread_nulls
from cantera.session import durable


def claims_actor(claims: Mapping[str, str]) -> dict[str, str | None]:
    """Who acted, by the claims of the request that wrote: the service is an agent, a signed-in user a human."""
    kind = {"service_role": "agente", "authenticated": "humano"}.get(claims.get("role", ""), "sistema")
    return {"actor_tipo": kind, "actor_id": claims.get("sub")}


def audit_changes(
    before: DataFrame,
    after: DataFrame,
    key: str = "id",
    ignore: Sequence[str] = ("actualizado",),
    actor_tipo: str = "humano",
    actor_id: str | None = None,
) -> DataFrame:
    """One audit row per key inserted, updated or deleted between two snapshots.

    Rows are compared null-safely over every column but ``ignore``; unchanged
    rows give nothing. The before and after images are kept as JSON text with
    null fields written out. ``claims_actor`` tells who acted from a request's claims.
    """
    cols = [c for c in before.columns if c not in ignore]
    b = before.select(F.col(key).alias("_k"), F.struct(*cols).alias("_b"), F.to_json(F.struct(*before.columns), {"ignoreNullFields": "false"}).alias("valor_antes"))
    a = after.select(F.col(key).alias("_k"), F.struct(*cols).alias("_a"), F.to_json(F.struct(*after.columns), {"ignoreNullFields": "false"}).alias("valor_despues"))
    joined = b.join(a, "_k", "full_outer")
    accion = (
        F.when(F.col("_b").isNull(), "insert").when(F.col("_a").isNull(), "delete").otherwise("update")
    )
    changed = F.col("_b").isNull() | F.col("_a").isNull() | ~F.col("_b").eqNullSafe(F.col("_a"))
    return joined.where(changed).select(
        F.col("_k").alias("entidad_id"),
        accion.alias("accion"),
        F.lit(actor_tipo).alias("actor_tipo"),
        F.lit(actor_id).cast("string").alias("actor_id"),
        F.when(F.col("_b").isNotNull(), F.col("valor_antes")).alias("valor_antes"),
        F.when(F.col("_a").isNotNull(), F.col("valor_despues")).alias("valor_despues"),
    )


def field_values_as_of(historial: DataFrame, t: dt.datetime) -> DataFrame:
    """Each company field's value at time ``t`` from its change history.

    The value is ``valor_despues`` of the latest change at or before ``t``;
    with none, ``valor_antes`` of the earliest change after it. Ties in time go
    to the larger id. One partial aggregation per (company, field), so a
    company with a huge history is reduced map-side.
    """
    at = instant(t)
    before = F.when(F.col("creado") <= at, F.struct("creado", "id", F.col("valor_despues").alias("v")))
    later = F.when(F.col("creado") > at, F.struct("creado", F.col("id"), F.col("valor_antes").alias("v")))
    agg = (
        historial.where(F.col("campo").isNotNull())
        .groupBy("empresa_id", "campo")
        .agg(F.max(before).alias("_b"), F.min(later).alias("_l"))
    )
    return agg.select(
        "empresa_id", "campo", F.when(F.col("_b").isNotNull(), F.col("_b.v")).otherwise(F.col("_l.v")).alias("valor")
    )


FIELD_VALUES_AS_OF_SQL = """
with h as (select * from empresa_historial where campo is not null),
b as (select empresa_id, campo, arg_max_null(valor_despues, (creado, id)) as v, true as found
      from h where creado <= timestamptz '2025-01-01 00:00:00+00' group by all),
l as (select empresa_id, campo, arg_min_null(valor_antes, (creado, id)) as v
      from h where creado > timestamptz '2025-01-01 00:00:00+00' group by all),
k as (select distinct empresa_id, campo from h)
select k.empresa_id, k.campo, case when b.found then b.v else l.v end as valor
from k left join b using (empresa_id, campo) left join l using (empresa_id, campo)
"""


def attach_parent(rows: DataFrame, parents: DataFrame, parent: Column, column: str) -> DataFrame:
    """Let ``column`` of all rows name the one row of ``parents`` that meets the condition.

    Anything but one such parent is an error, as rows would vanish or multiply.
    """
    found = [r.id for r in parents.where(parent).select("id").limit(2).collect()]
    if len(found) != 1:
        raise ValueError(f"{column} needs one parent, but {'several match' if found else 'none matches'}")
    return rows.withColumn(column, F.lit(found[0]))


def insert_missing(target: DataFrame, incoming: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add incoming rows whose key is new, one for each key; existing rows stay untouched."""
    new = incoming.join(target.select(*keys), list(keys), "left_anti").dropDuplicates(list(keys))
    return target.unionByName(new, allowMissingColumns=True)


def upsert(
    target: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    target_order: Sequence[str] = ("creado", "id"),
    incoming_order: Sequence[str] = ("ultima_actualizacion", "id"),
) -> DataFrame:
    """Upsert with nulls-equal keys: one row per key afterwards.

    Per key, the target keeps its earliest row (by ``target_order``) and takes
    ``update_cols`` from the winning incoming row (the greatest by
    ``incoming_order``), nulls included. A key only in ``incoming`` adds its
    winning row. Applying the same incoming rows twice equals applying them
    once. Both sides are reduced to one row per key with partial aggregations
    before the join.
    """
    cols = target.columns
    t_first = target.groupBy(*keys).agg(
        F.min_by(F.struct(*cols), F.struct(*target_order)).alias("_t")
    )
    i_win = incoming.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols if c in incoming.columns]), F.struct(*incoming_order)).alias("_i")
    )
    cond = [t_first[k].eqNullSafe(i_win[k]) for k in keys]
    joined = t_first.join(i_win, cond, "full_outer")
    out = []
    for c in cols:
        if c in update_cols:
            value = F.when(F.col("_i").isNotNull(), F.col(f"_i.{c}")).otherwise(F.col(f"_t.{c}"))
        elif c in incoming.columns:
            value = F.when(F.col("_t").isNotNull(), F.col(f"_t.{c}")).otherwise(F.col(f"_i.{c}"))
        else:
            value = F.col(f"_t.{c}")
        out.append(value.alias(c))
    return joined.select(*out)


DENOMINATOR_KEY = ("localidad_id", "partido_id", "provincia_id", "tipo_empresa", "fuente_nombre")
DENOMINATOR_UPDATES = ("cantidad", "metodo", "ultima_actualizacion")


def upsert_denominators(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert denominators on their area-type-source key (nulls equal)."""
    return upsert(target, incoming, DENOMINATOR_KEY, DENOMINATOR_UPDATES)


UPSERT_DENOMINATORS_SQL = """
with t as (
  select * from (select *, row_number() over (partition by localidad_id, partido_id, provincia_id, tipo_empresa, fuente_nombre
                                            order by creado, id) as r from denominadores) where r = 1
), i as (
  select * from (select *, row_number() over (partition by localidad_id, partido_id, provincia_id, tipo_empresa, fuente_nombre
                                            order by ultima_actualizacion desc, id desc) as r from denominadores) where r = 1
)
select t.id, i.cantidad, i.metodo, i.ultima_actualizacion
from t join i on t.localidad_id is not distinct from i.localidad_id and t.partido_id is not distinct from i.partido_id
  and t.provincia_id is not distinct from i.provincia_id and t.tipo_empresa is not distinct from i.tipo_empresa
  and t.fuente_nombre is not distinct from i.fuente_nombre
"""


def _flag_refs(df: DataFrame, refs: Mapping[str, DataFrame]) -> DataFrame:
    """Null each reference column that points at a deleted id; flag the row.

    ``refs`` maps a column to the deleted ids it may point at. Null
    references are spread so they never gather in one partition.
    """
    nulled = []
    for i, (column, dead) in enumerate(refs.items()):
        tag = f"_dead{i}"
        ids = dead.select(F.col("id").alias(tag), F.lit(True).alias(f"{tag}_hit"))
        df = df.join(ids, spread_nulls(F.col(column), F.col("id")) == F.col(tag), "left").drop(tag)
        hit = F.coalesce(F.col(f"{tag}_hit"), F.lit(False))
        df = df.withColumn(column, F.when(hit, F.lit(None).cast(df.schema[column].dataType)).otherwise(F.col(column)))
        nulled.append(hit)
    flag = F.lit(False)
    for hit in nulled:
        flag = flag | hit
    return df.withColumn("_anulada", flag).drop(*[f"_dead{i}_hit" for i in range(len(refs))])


def cascade_delete(tables: Mapping[str, DataFrame], dead_companies: Column) -> dict[str, DataFrame]:
    """The tables left after deleting companies that match ``dead_companies``.

    Cascades: the companies' history rows and missions; the deleted missions'
    calls and findings; the deleted findings' evidence. Set to null: findings'
    ``empresa_id`` and ``candidato_de``, signals' ``empresa_id``,
    ``mision_id`` and ``hallazgo_id``, and calls' ``hallazgo_id`` when they
    point at deleted rows. Each result carries ``_anulada`` (a reference was
    nulled). Deletes are semi and anti joins on the deleted ids.
    """
    emp, hist, mis = tables["empresas"], tables["empresa_historial"], tables["misiones"]
    hal, evi, sen, cos = tables["hallazgos"], tables["evidencias"], tables["senales"], tables["costos_ia"]
    # written once each, as several tables look them up
    dead_co = durable(emp.where(dead_companies).select("id"))
    dead_mis = mis.join(dead_co.withColumnRenamed("id", "empresa_id"), "empresa_id", "left_semi").select("id")
    dead_mis = durable(dead_mis)
    dead_hal = durable(hal.join(dead_mis.withColumnRenamed("id", "mision_id"), "mision_id", "left_semi").select("id"))
    no_flag = F.lit(False).alias("_anulada")
    out = {
        "empresas": emp.join(dead_co, "id", "left_anti").select("*", no_flag),
        "empresa_historial": hist.join(dead_co.withColumnRenamed("id", "empresa_id"), "empresa_id", "left_anti").select("*", no_flag),
        "misiones": mis.join(dead_mis, "id", "left_anti").select("*", no_flag),
        "evidencias": evi.join(dead_hal.withColumnRenamed("id", "hallazgo_id"), "hallazgo_id", "left_anti").select("*", no_flag),
    }
    kept_hal = hal.join(dead_hal, "id", "left_anti")
    out["hallazgos"] = _flag_refs(kept_hal, {"empresa_id": dead_co, "candidato_de": dead_co})
    kept_cos = cos.join(
        dead_mis.select(F.col("id").alias("_dm")), spread_nulls(F.col("mision_id"), F.col("id")) == F.col("_dm"), "left_anti"
    )
    out["costos_ia"] = _flag_refs(kept_cos, {"hallazgo_id": dead_hal})
    out["senales"] = _flag_refs(sen, {"empresa_id": dead_co, "mision_id": dead_mis, "hallazgo_id": dead_hal})
    return {name: df.select(*[c for c in tables[name].columns], "_anulada") for name, df in out.items()}


CASCADE_TABLES = ("empresas", "empresa_historial", "misiones", "hallazgos", "evidencias", "senales", "costos_ia")

CASCADE_DELETE_COMPANIES_SQL = """
with dc as (select id from empresas where not activa),
dm as (select id from misiones where empresa_id in (select id from dc)),
dh as (select id from hallazgos where mision_id in (select id from dm)),
stats(tabla, borradas, anuladas, restantes) as (
  select 'empresas', (select count(*) from dc), 0, (select count(*) from empresas) - (select count(*) from dc)
  union all
  select 'empresa_historial', count(*) filter (where empresa_id in (select id from dc)), 0,
         count(*) filter (where empresa_id not in (select id from dc)) from empresa_historial
  union all
  select 'misiones', (select count(*) from dm), 0, (select count(*) from misiones) - (select count(*) from dm)
  union all
  select 'hallazgos', count(*) filter (where mision_id in (select id from dm)),
         count(*) filter (where mision_id not in (select id from dm)
                          and (empresa_id in (select id from dc) or candidato_de in (select id from dc))),
         count(*) filter (where mision_id not in (select id from dm)) from hallazgos
  union all
  select 'evidencias', count(*) filter (where hallazgo_id in (select id from dh)), 0,
         count(*) filter (where hallazgo_id not in (select id from dh)) from evidencias
  union all
  select 'senales', 0,
         count(*) filter (where empresa_id in (select id from dc) or mision_id in (select id from dm)
                          or hallazgo_id in (select id from dh)), count(*) from senales
  union all
  select 'costos_ia', count(*) filter (where mision_id in (select id from dm)),
         count(*) filter (where (mision_id is null or mision_id not in (select id from dm)) and hallazgo_id in (select id from dh)),
         count(*) filter (where mision_id is null or mision_id not in (select id from dm)) from costos_ia
)
select tabla, borradas::bigint as borradas, anuladas::bigint as anuladas, restantes::bigint as restantes from stats
"""


def expire_approvals(aprobaciones: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Pending approval requests past their deadline become ``vencida``.

    A request with no deadline gets the store's default: 48 hours after it
    was requested. Returns the whole table with ``estado`` and ``vence``
    updated and ``expirada`` marking the rows this run expired.
    """
    now = instant(as_of)
    deadline = F.coalesce(F.col("vence"), F.col("solicitada") + F.make_dt_interval(hours=F.lit(48)))
    expired = (F.col("estado") == "pendiente") & (deadline < now)
    return aprobaciones.withColumns(
        {
            "vence": deadline,
            "expirada": F.coalesce(expired, F.lit(False)),
            "estado": F.when(F.coalesce(expired, F.lit(False)), F.lit("vencida")).otherwise(F.col("estado")),
        }
    )
