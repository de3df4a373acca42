"""Deletes and loads against plain-Python versions over whole tables, and the laws they keep.

Rows that a test writes itself are made up.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cantera.operators import quality, references
from cantera.plans.store import STORE_TABLES, read_store

FOLLOWS = {
    "denominadores": [("localidad_id", "localidades"), ("partido_id", "partidos"), ("provincia_id", "provincias")],
    "empresa_historial": [("empresa_id", "empresas")],
    "misiones": [("empresa_id", "empresas")],
    "hallazgos": [("mision_id", "misiones")],
    "costos_ia": [("mision_id", "misiones")],
    "evidencias": [("hallazgo_id", "hallazgos")],
}
NEEDS = FOLLOWS | {"partidos": [("provincia_id", "provincias")], "localidades": [("partido_id", "partidos")]}


def forgets():
    """References that become null, by table."""
    return [(t, c, p) for t, c, p in quality.FOREIGN_KEYS if (c, p) not in NEEDS.get(t, []) and (t, c) != ("empresa_historial", "mision_id")]


@pytest.fixture(scope="module")
def store(spark, sf001):
    return read_store(spark, sf001)


@pytest.fixture(scope="module")
def rows(store):
    return {name: {r.id: r for r in df.collect()} for name, df in store.items()}


def plain_purge(rows):
    """Deleted, blocked and changed rows, by following references until nothing more goes."""
    bad = {"empresas": "descartada", "senales": "descartada", "hallazgos": "rechazado", "misiones": "cancelada"}
    gone = {name: {i for i, r in table.items() if name in bad and r.estado == bad[name]} for name, table in rows.items()}
    gone["localidades"] = {i for i, r in rows["localidades"].items() if r.codigo_indec is None}
    wanted = {i for i, r in rows["partidos"].items() if r.codigo_indec is None}
    blocked = wanted & {r.partido_id for i, r in rows["localidades"].items() if i not in gone["localidades"]}
    gone["partidos"] = wanted - blocked
    more = True
    while more:
        more = False
        for name, refs in FOLLOWS.items():
            new = {i for i, r in rows[name].items() if i not in gone[name] and any(r[c] in gone[p] for c, p in refs)}
            gone[name] |= new
            more = more or bool(new)
    changed = {(t, i) for t, c, p in forgets() for i, r in rows[t].items() if i not in gone[t] and r[c] in gone[p]}
    return gone, blocked, changed


def test_purge_equals_following_every_reference(store, rows):
    gone, blocked, changed = plain_purge(rows)
    done = references.delete_rows(store, references.discarded())
    want = {(t, i): "borrada" for t, ids in gone.items() for i in ids} | {("partidos", i): "bloqueada" for i in blocked} | {key: "anulada" for key in changed}
    effects = done.effects.collect()
    assert {(r.tabla, r.id): r.efecto for r in effects} == want and len(effects) == len(want)
    assert {"borrada", "bloqueada", "anulada"} == set(want.values())
    left = {name: {r.id: r for r in df.collect()} for name, df in done.tables.items()}
    for name, table in left.items():
        assert set(table) == set(rows[name]) - gone[name]
        cleared = {c: p for t, c, p in forgets() if t == name}
        for i, row in table.items():
            old = rows[name][i].asDict()
            new = {k: None if k in cleared and v in gone[cleared[k]] else v for k, v in old.items()}
            if name == "senales" and old["hallazgo_id"] and not new["hallazgo_id"]:
                new["empresa_id"] = None
            assert row.asDict() == new
    again = references.delete_rows(done.tables, references.discarded())
    assert {r.efecto for r in again.effects.collect()} == {"bloqueada"}


def test_any_table_can_be_the_root(spark, store):
    """A province stays while a district names it; one without districts takes only its denominators along."""
    provinces = store["provincias"].limit(1).withColumn("id", F.lit("empty")).unionByName(store["provincias"])
    areas = store["denominadores"].limit(1).withColumns({"id": F.lit("d"), "provincia_id": F.lit("empty"), "localidad_id": F.lit(None).cast("string"), "partido_id": F.lit(None).cast("string")})
    tables = {"provincias": provinces, "partidos": store["partidos"], "denominadores": areas}
    done = references.delete_rows(tables, {"provincias": F.lit(True)})
    effects = {(r.tabla, r.id): r.efecto for r in done.effects.collect()}
    assert effects.pop(("provincias", "empty")) == effects.pop(("denominadores", "d")) == "borrada"
    assert set(effects.values()) == {"bloqueada"} and len(effects) == store["provincias"].count()


def test_tables_that_follow_cannot_be_restricted(store, monkeypatch):
    monkeypatch.setattr(references, "RESTRICT", frozenset({("hallazgos", "empresa_id"), ("evidencias", "hallazgo_id")}))
    monkeypatch.setattr(references, "CASCADE", frozenset({("hallazgos", "mision_id")}))
    with pytest.raises(ValueError, match="hallazgos"):
        references.delete_rows(store, references.discarded())


def test_load_keeps_every_rule_and_loses_no_row(spark, store, rows):
    done = references.load_store(store)
    loaded = {name: {r.id: r for r in df.collect()} for name, df in done.tables.items()}
    rejected = {name: {r.id: r for r in df.collect()} for name, df in done.rejected.items()}
    rules = {
        "empresas": quality.company_rules(), "misiones": quality.mission_rules(), "evidencias": quality.evidence_rules(),
    }
    broken = {name: {r.id: set(r.motivos) for r in quality.with_violations(store[name], rule).collect()} for name, rule in rules.items()}
    broken["denominadores"] = {r.id: set(r.motivos) for r in quality.check_denominators(store["denominadores"]).collect()}
    for r in quality.company_key_conflicts(store["empresas"]).collect():
        broken["empresas"][r.id].add(r.clave)
    broken["empresa_historial"] = {i: set() if r.actor_tipo in ("humano", "agente", "sistema") else {"actor_tipo"} for i, r in rows["empresa_historial"].items()}
    for name in STORE_TABLES:
        assert set(loaded[name]) | set(rejected[name]) == set(rows[name]) and not set(loaded[name]) & set(rejected[name])
        assert all({k: v for k, v in r.asDict().items() if k != "motivos"} == rows[name][i].asDict() for i, r in rejected[name].items())
        for i, r in rows[name].items():
            lost = {"referencia"} if any(r[c] is not None and r[c] not in loaded[p] for c, p in NEEDS.get(name, [])) else set()
            if name in broken:
                assert set(rejected[name][i].motivos if i in rejected[name] else []) == broken[name][i] | lost
            elif name != "senales":
                assert (i in rejected[name]) == bool(lost)
    for t, c, p in forgets():
        assert all(r[c] == (rows[t][i][c] if rows[t][i][c] in loaded[p] else None) for i, r in loaded[t].items())
    orphan = [i for i, r in rows["senales"].items() if r.empresa_id in loaded["empresas"] and r.hallazgo_id and r.hallazgo_id not in loaded["hallazgos"]]
    assert all("empresa_sin_hallazgo" in rejected["senales"][i].motivos for i in orphan)
    again = references.load_store(done.tables)
    assert all(df.isEmpty() for df in again.rejected.values())
