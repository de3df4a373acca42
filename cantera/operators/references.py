"""Deletes and loads that keep every reference right.

The store's foreign keys say what a delete does to the rows that name a deleted one: they go
too, they forget it, or they forbid the delete. Tables are decided one after another, in an
order that both kinds of dependence allow, so each is read once however long the chain is.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantera.operators import quality
from cantera.operators.changes import _flag_refs
from cantera.operators.matching import spread_nulls
from cantera.operators.quality import ACTOR_TYPES, FOREIGN_KEYS, with_violations
from cantera.session import durable

# What happens to a row whose reference (table, column) names a deleted row: it goes too
# (CASCADE), it forbids the delete (RESTRICT), it keeps the reference as history (KEEP), or,
# for all other foreign keys, the reference becomes null.
CASCADE = frozenset(
    {
        ("denominadores", "localidad_id"),
        ("denominadores", "partido_id"),
        ("denominadores", "provincia_id"),
        ("empresa_historial", "empresa_id"),
        ("misiones", "empresa_id"),
        ("hallazgos", "mision_id"),
        ("costos_ia", "mision_id"),
        ("evidencias", "hallazgo_id"),
    }
)
RESTRICT = frozenset({("partidos", "provincia_id"), ("localidades", "partido_id")})
KEEP = frozenset({("empresa_historial", "mision_id")})
#: A row that loses the first reference loses the second too, as it is only valid with both.
TOGETHER = {"senales": ("hallazgo_id", "empresa_id")}

FINDING_STATES = ("crudo", "validado", "aceptado", "rechazado", "duplicado", "revision")

Keys = Sequence[tuple[str, str, str]]


def union(parts: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def labelled(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """The ids of all tables' rows, and further columns, with the table's name."""
    return union(rows.select(F.lit(name).alias("tabla"), "id", *columns) for name, rows in tables.items())


@dataclass(frozen=True)
class Deleted:
    """The tables left, and a row for each one affected: tabla, id, efecto."""

    tables: dict[str, DataFrame]
    effects: DataFrame


def clear(name: str, rows: DataFrame, gone: Mapping[str, DataFrame], keys: Keys) -> DataFrame:
    """Null the references of ``rows`` that name a row in ``gone`` (ids by table), but for the required and kept ones."""
    refs = {c: gone[p] for t, c, p in keys if t == name and p in gone and (t, c) not in CASCADE | RESTRICT | KEEP}
    if not refs:
        return rows
    cleared = _flag_refs(rows.withColumn("_had", F.col(TOGETHER[name][0]).isNotNull()) if name in TOGETHER else rows, refs)
    if name in TOGETHER:
        first, second = TOGETHER[name]
        cleared = cleared.withColumn(second, F.when(~(F.col("_had") & F.col(first).isNull()), F.col(second)))
    return cleared.select(*rows.columns)


def delete_rows(tables: Mapping[str, DataFrame], unwanted: Mapping[str, Column], keys: Keys = FOREIGN_KEYS) -> Deleted:
    """Delete the ``unwanted`` rows (a condition by table) and all that can't be without them.

    A row that a staying row's restricting reference names is blocked: it stays, and nothing
    goes on its account. References that would dangle become null. A table can't both follow
    its parents and be restricted, as then a parent could only go in part; such keys, and
    keys that follow each other in a circle, are refused.
    """
    keys = [k for k in keys if k[0] in tables and k[2] in tables]
    follow = [k for k in keys if k[:2] in CASCADE]
    restrict = [k for k in keys if k[:2] in RESTRICT]
    if both := {t for t, _, _ in follow} & {p for _, _, p in restrict}:
        raise ValueError(f"tables that follow their parents can't be restricted: {sorted(both)}")
    order = TopologicalSorter({name: set() for name in tables})
    for child, _, parent in follow:
        order.add(child, parent)
    for child, _, parent in restrict:
        order.add(parent, child)
    gone: dict[str, DataFrame] = {}
    blocked: dict[str, DataFrame] = {}
    for name in order.static_order():
        doomed = [tables[name].where(unwanted[name]).select("id")] if name in unwanted else []
        for child, column, parent in restrict:
            if parent == name and doomed:
                stays = tables[child].join(gone[child], "id", "left_anti") if child in gone else tables[child]
                held = durable(doomed[0].join(stays.select(F.col(column).alias("id")), "id", "left_semi"))
                doomed = [doomed[0].join(held, "id", "left_anti")]
                blocked[name] = blocked[name].unionByName(held).distinct() if name in blocked else held
        for child, column, parent in follow:
            if child == name and parent in gone:
                rows = tables[name].select("id", F.col(column).alias("_of")).where("_of is not null")
                doomed.append(rows.join(gone[parent].select(F.col("id").alias("_of")), "_of", "left_semi").select("id"))
        if doomed:
            gone[name] = durable(union(doomed).distinct())
    left = {}
    for name, rows in tables.items():
        stays = rows.join(gone[name], "id", "left_anti").select(*rows.columns) if name in gone else rows
        left[name] = clear(name, stays, gone, keys)
    return Deleted(left, effects(tables, gone, blocked, keys))


def effects(tables: Mapping[str, DataFrame], gone: Mapping[str, DataFrame], blocked: Mapping[str, DataFrame], keys: Keys) -> DataFrame:
    """Deleted and blocked rows, and those that stay but lost a reference."""
    lost = []
    for parent, ids in gone.items():
        named = [(t, c) for t, c, p in keys if p == parent and (t, c) not in CASCADE | RESTRICT | KEEP]
        if named:
            refs = union(tables[t].where(F.col(c).isNotNull()).select(F.lit(t).alias("tabla"), "id", F.col(c).alias("_of")) for t, c in named)
            lost.append(refs.join(ids.select(F.col("id").alias("_of")), "_of", "left_semi").select("tabla", "id"))
    parts = [labelled(gone).withColumn("efecto", F.lit("borrada"))] if gone else []
    if blocked:
        parts.append(labelled(blocked).withColumn("efecto", F.lit("bloqueada")))
    decided = durable(union(parts))
    if not lost:
        return decided
    cleared = union(lost).distinct().join(decided, ["tabla", "id"], "left_anti")
    return decided.unionByName(cleared.withColumn("efecto", F.lit("anulada")))


def discarded() -> dict[str, Column]:
    """What research discarded, and places without a census code."""
    state, uncoded = F.col("estado"), F.col("codigo_indec").isNull()
    return {
        "empresas": state == "descartada",
        "senales": state == "descartada",
        "hallazgos": state == "rechazado",
        "misiones": state == "cancelada",
        "localidades": uncoded,
        "partidos": uncoded,
    }


@dataclass(frozen=True)
class Loaded:
    """The loaded rows of every table with their references mended, and the rejected ones as they came, with ``motivos``."""

    tables: dict[str, DataFrame]
    rejected: dict[str, DataFrame]


def load_rules(tables: Mapping[str, DataFrame]) -> dict[str, dict[str, Column]]:
    """The rules by table that a row must keep to be loaded; true where it breaks one."""
    return {
        "denominadores": quality.denominator_rules(F.col("_repetida")),
        "empresas": quality.company_rules() | {k: F.array_contains("_claves", k) for k in ("cuit", "dominio", "identificador_oficial")},
        "misiones": quality.mission_rules(),
        "hallazgos": {"estado_invalido": F.col("estado").isNull() | ~F.col("estado").isin(*FINDING_STATES)},
        "senales": quality.signal_rules(),
        "evidencias": quality.evidence_rules(),
        "empresa_historial": {"actor_tipo": F.col("actor_tipo").isNull() | ~F.col("actor_tipo").isin(*ACTOR_TYPES)},
    } | {name: {} for name in ("provincias", "partidos", "localidades", "costos_ia") if name in tables}


def with_repeated_keys(name: str, rows: DataFrame) -> DataFrame:
    """Mark repeated keys, judged among all rows."""
    if name == "empresas":
        conflicts = quality.company_key_conflicts(rows).groupBy("id").agg(F.collect_set("clave").alias("_claves"))
        return rows.join(conflicts, "id", "left")
    if name == "denominadores":
        repeats = quality.find_key_conflicts(rows, quality.DENOMINATOR_KEY, ["creado"]).select("id", F.lit(True).alias("_repetida"))
        return rows.join(repeats, "id", "left")
    return rows


def dangling(rows: DataFrame, column: str, ids: DataFrame, flag: str) -> DataFrame:
    """Add ``flag``: the reference is set but names none of ``ids``."""
    known = ids.select(F.col("id").alias("_known"))
    joined = rows.join(known, spread_nulls(F.col(column), F.col("id")).eqNullSafe(F.col("_known")), "left")
    return joined.withColumn(flag, F.col(column).isNotNull() & F.col("_known").isNull()).drop("_known")


def load_store(tables: Mapping[str, DataFrame], keys: Keys = FOREIGN_KEYS) -> Loaded:
    """Decide which rows of a full dump an empty store can hold.

    A row is rejected if a reference that it can't be without names no loaded row
    (``referencia``), or if it breaks a rule of its table once its other dangling references
    are null. Those that no rule looks at are mended last, as tables may name each other.
    """
    rules = load_rules(tables)
    required = CASCADE | RESTRICT
    keys = [k for k in keys if k[0] in tables and k[2] in tables and k[:2] not in KEEP]
    judged = {(name, column) for name, pair in TOGETHER.items() for column in pair}
    order = TopologicalSorter({name: set() for name in tables})
    for child, column, parent in keys:
        if (child, column) in required | judged:
            order.add(child, parent)
    loaded: dict[str, DataFrame] = {}
    reasons: dict[str, DataFrame] = {}
    for name in order.static_order():
        rows, lost = with_repeated_keys(name, tables[name]), F.lit(False)
        for child, column, parent in keys:
            if child == name and (name, column) in required | judged:
                flag = f"_sin_{column}"
                rows = dangling(rows, column, loaded[parent], flag)
                if (name, column) in required:
                    lost = lost | F.col(flag)
                else:
                    rows = rows.withColumn(column, F.when(~F.col(flag), F.col(column)))
        checked = durable(with_violations(rows, {**rules[name], "referencia": lost}).select("id", "motivos"))
        loaded[name] = checked.where(F.size("motivos") == 0).select("id")
        reasons[name] = checked.where(F.size("motivos") > 0)
    passed, rejected = {}, {}
    for name, rows in tables.items():
        kept = rows.join(reasons[name], "id", "left_anti")
        for child, column, parent in keys:
            if child == name and (name, column) not in required:
                kept = dangling(kept, column, loaded[parent], "_lost").withColumn(column, F.when(~F.col("_lost"), F.col(column))).drop("_lost")
        passed[name] = kept.select(*rows.columns)
        rejected[name] = rows.join(reasons[name], "id").select(*rows.columns, "motivos")
    return Loaded(passed, rejected)
