"""Firm groups, promotion, merges and their undoing against plain-Python versions and the laws they keep.

Companies and findings that a test writes itself are made up.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cantera.functions.keys import GENERIC_DOMAINS, site_key
from cantera.operators import firms, merging
from cantera.operators.groups import connected_groups
from cantera.operators.missions import mission_type_config
from cantera.plans import firms as jobs
from cantera.sources.tables import Tables


def digits(text):
    found = re.sub("[^0-9]", "", text or "")
    return found if len(found) == 11 else None


def site(web):
    host = re.sub(r"^www\.", "", re.sub("^https?://", "", (web or "").strip().split("?")[0].lower())).split("/")[0]
    host = re.sub(":[0-9]*$", "", host)
    return host if host and host not in GENERIC_DOMAINS else None


def grams(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", (name or "").lower()) if not unicodedata.combining(c))
    noise = r"\b(s\.?a\.?s?|s\.?r\.?l\.?|sociedad anonima|sociedad de responsabilidad limitada|ltda|inc|corp|el|la|los|las|de|del)\b"
    words = re.sub("[^a-z0-9 ]", " ", re.sub(noise, " ", plain)).split()
    return frozenset(p[i : i + 3] for w in words for p in [f"  {w} "] for i in range(len(p) - 2))


def joined(links):
    """The members connected with each one, by repeated merging of sets."""
    group = {}
    for a, b in links:
        one, two = group.setdefault(a, {a}), group.setdefault(b, {b})
        if one is not two:
            one |= two
            for member in two:
                group[member] = one
    return group


def shared(keys):
    """Links between the members of each key, from (key, member) pairs."""
    first = {}
    return [(first.setdefault(key, member), member) for key, member in keys if key is not None]


@pytest.mark.parametrize(
    ("web", "key"),
    [(" https://acme.ar:80/x", "acme.ar"), ("ACME.ar?next=/a:1", "acme.ar"), ("http://www.gmail.com:443", None), ("\t", None), (None, None), ("acme.ar:/", "acme.ar")],
)
def test_site_key(spark, web, key):
    assert spark.createDataFrame([(web,)], "web string").select(site_key("web")).first()[0] == key


def test_merge_groups_equal_brute_force(spark, sf001):
    stored = Tables(spark, sf001).empresas.select("id", "nombre", "cuit", "cuit_verificado", "web", "fecha_alta")
    # one firm with thousands of copies, and names a letter apart
    copies = spark.range(3000).select(
        F.concat(F.lit("copy"), "id").alias("id"), F.lit("Grúas Ñandú").alias("nombre"), F.lit("30-11111111-2").alias("cuit"),
        (F.col("id") % 2 == 0).alias("cuit_verificado"), F.lit(None).cast("string").alias("web"), F.timestamp_seconds("id").alias("fecha_alta"),
    )
    near = [(f"near{i}", n, None, False, None) for i, n in enumerate(["constructora universal metropolitana", "constructora universal metropolitan", "GRUAS NANDU S.A.", "", None])]
    near = spark.createDataFrame(near, "id string, nombre string, cuit string, cuit_verificado boolean, web string").withColumn("fecha_alta", F.timestamp_seconds(F.lit(10**9)))
    companies = stored.unionByName(copies).unionByName(near)
    rows = companies.collect()
    kinds = {
        "cuit": shared((digits(r.cuit) if r.cuit_verificado else None, r.id) for r in rows),
        "dominio": shared((site(r.web), r.id) for r in rows),
        "nombre": shared((grams(r.nombre) or None, r.id) for r in rows),
    }
    sets = {grams(r.nombre): r.id for r in rows if grams(r.nombre)}
    listed = list(sets.items())
    kinds["nombre"] += [(i, j) for n, (a, i) in enumerate(listed) for b, j in listed[:n] if 10 * len(a & b) >= 9 * len(a | b)]
    members = set()
    for kind, links in kinds.items():
        members |= {(m, kind) for a, b in links if a != b for m in (a, b)}
    in_set = defaultdict(set)
    for r in rows:
        in_set[grams(r.nombre)].add(r.id)
    members |= {(m, "nombre") for ids in in_set.values() if any((i, "nombre") in members for i in ids) for m in ids}
    groups = joined(link for links in kinds.values() for link in links)
    order = {r.id: (r.fecha_alta, r.id) for r in rows}
    want = {i: (min(g, key=order.get), len(g), sorted(k for m, k in members if m == i) if not i.startswith("copy") else None) for i, g in groups.items() if len(g) > 1}
    got = {r.id: (r.superviviente, r.tamano, r.motivos if not r.id.startswith("copy") else None) for r in firms.company_merge_groups(companies).collect()}
    assert got == want and got["near2"][1] == 3001 and got["near0"][0] == "near0"


FINDINGS = "id string, estado string, cuit_crudo string, web_cruda string, nombre_crudo string, mision_id string, creado int"


def test_promotion_finds_founds_and_waits(spark, sf001):
    t = Tables(spark, sf001)
    findings = [
        ("a1", "validado", "30-22222222-3", "https://one.ar", "One", "m", 5),
        ("a2", "validado", None, "one.ar:80", "One SA", "m", 3),  # earlier, but without evidence
        ("a3", "validado", "30222222223", None, "Uno", "m", 7),
        ("b1", "validado", "30-33333333-4", "two.ar", "Two", "m", 1),  # links two companies
        ("c1", "validado", None, None, "Three", "m", 1),
        ("c2", "validado", None, None, "Three", "m", 1),
        ("d1", "validado", None, "four.ar", " \t", "m", 1),
        ("e1", "validado", None, "five.ar", "Five", "review", 1),
        ("f1", "crudo", None, "one.ar", "One", "m", 1),
    ]
    hallazgos = spark.createDataFrame(findings, FINDINGS).withColumn("creado", F.timestamp_seconds("creado"))
    hallazgos = t.hallazgos.limit(0).unionByName(hallazgos, allowMissingColumns=True)
    misiones = spark.createDataFrame([("m", "discovery"), ("review", "contact_research")], "id string, mission_type string")
    evidencias = spark.createDataFrame([(i,) for i in ("a1", "a3", "b1", "c1", "c2", "d1", "e1")], "hallazgo_id string")
    companies = spark.createDataFrame([("x", "30333333334", True, None, 9), ("y", None, False, "TWO.ar/x", 8), ("z", "30222222223", False, None, 1)], "id string, cuit string, cuit_verificado boolean, web string, at int")
    companies = companies.withColumn("fecha_alta", F.timestamp_seconds("at")).withColumn("veces_encontrada", F.lit(4)).drop("at")
    empresas = t.empresas.limit(0).unionByName(companies, allowMissingColumns=True)
    done = firms.promote_findings(hallazgos, misiones, evidencias, empresas, mission_type_config(spark), "agent-1")
    got = {r.hallazgo_id: (r.estado_nuevo, r.empresa_id, r.origen_hallazgo_id) for r in done.decisions.collect()}
    assert got == {
        "a1": ("aceptado", None, "a1"),
        "a2": ("duplicado", None, "a1"),
        "a3": ("duplicado", None, "a1"),
        "b1": ("duplicado", "y", None),
        "c1": ("aceptado", None, "c1"),
        "c2": ("aceptado", None, "c2"),
        "d1": ("validado", None, None),
        "e1": ("validado", None, None),
    }
    after = {r.id: r for r in done.empresas.collect()}
    new = {r.origen_hallazgo_id: r for r in after.values() if r.origen_hallazgo_id}
    assert len(after) == 6 and after["y"].veces_encontrada == 5 and after["x"].veces_encontrada == 4
    assert new["a1"].veces_encontrada == 3 and new["a1"].nombre == "One"
    states = {r.id: (r.estado, r.empresa_id) for r in done.hallazgos.collect()}
    assert len(states) == len(findings) and states["a2"] == ("duplicado", new["a1"].id) and states["f1"] == ("crudo", None)
    audit = {r.entidad_id: r for r in done.audit.collect()}
    assert set(audit) == {"y"} | {r.id for r in new.values()}
    assert {(r.actor_tipo, r.actor_id) for r in audit.values()} == {("agente", "agent-1")}
    assert audit["y"].accion == "update" and audit[new["c1"].id].valor_antes is None
    again = firms.promote_findings(done.hallazgos, misiones, evidencias, done.empresas, mission_type_config(spark), "agent-1")
    assert {r.hallazgo_id for r in again.decisions.collect()} == {"d1", "e1"} and again.audit.isEmpty()


def identifiers(company):
    return {("c", digits(company.cuit) if company.cuit_verificado else None), ("d", site(company.web)), ("o", company.identificador_oficial)}


@pytest.fixture(scope="module")
def merged(spark, sf001):
    return jobs.merged_store(spark, sf001)


def test_merges_keep_their_laws(spark, sf001, merged):
    before = {r.id: r for r in Tables(spark, sf001).empresas.collect()}
    groups = joined(shared((key, r.id) for r in before.values() for key in identifiers(r) if key[1] is not None))
    order = {i: (r.fecha_alta, i) for i, r in before.items()}
    owner = {i: min(g, key=order.get) for i, g in groups.items()}
    after = {r.id: r for r in merged.tables["empresas"].collect()}
    assert set(after) == {owner.get(i, i) for i in before} and len(after) < len(before)
    keys = [k for r in after.values() for k in identifiers(r) if k[1] is not None]
    assert len(keys) == len(set(keys))
    for name, columns in merging.COMPANY_REFERENCES.items():
        old = {r.id: r for r in Tables(spark, sf001).get(name).collect()}
        new = {r.id: r for r in merged.tables[name].collect() if r.id in old}
        assert len(new) == len(old)
        assert all(new[i][c] == owner.get(r[c], r[c]) for i, r in old.items() for c in columns)
    report = merging.merge_report(merged).collect()
    assert {r.id for r in report} == {owner[i] for i, g in groups.items() if len(g) > 1}
    for r in report:
        firm = sorted(groups[r.id], key=order.get)
        assert r.absorbidas == len(firm) - 1 and r.veces_encontrada == sum(before[i].veces_encontrada for i in firm)
        for field in merging.FILLED:
            assert r[field] == next((before[i][field] for i in firm if (before[i][field] or "").strip()), None)
    assert merging.same_firm(merged.tables["empresas"]).isEmpty()


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_undone_merges_give_everything_back(spark, sf001, merged):
    every = merged.log.select(F.col("empresa_id").alias("id")).distinct()
    undone = merging.undo_merges(merged, every)
    assert rows_of(undone.tables["empresas"]) == rows_of(Tables(spark, sf001).empresas)
    logged = merged.log.select("id").unionByName(undone.log.select("id"))
    for name in merging.COMPANY_REFERENCES:
        assert rows_of(undone.tables[name].join(logged, "id", "left_anti")) == rows_of(Tables(spark, sf001).get(name).select(*undone.tables[name].columns))
    assert undone.moves.isEmpty()


def test_only_merges_without_a_shared_tax_id_are_taken_apart(spark, sf001, merged):
    before = {r.id: r for r in Tables(spark, sf001).empresas.collect()}
    groups = joined(shared((key, r.id) for r in before.values() for key in identifiers(r) if key[1] is not None))
    apart = set()
    for g in groups.values():
        cuits = [digits(before[i].cuit) for i in g if before[i].cuit_verificado and digits(before[i].cuit)]
        if len(g) > 1 and len(cuits) == len(set(cuits)):
            apart |= g
    got = jobs.undo_merges(spark, sf001).collect()
    assert {r.id for r in got} == apart and apart
    names = Tables(spark, sf001).hallazgos.where("empresa_id is not null").groupBy("empresa_id").count().collect()
    counts = {r.empresa_id: r["count"] for r in names}
    for r in got:
        assert [r[c] for c in ("nombre", "email", "telefono", "web", "veces_encontrada")] == [before[r.id][c] for c in ("nombre", "email", "telefono", "web", "veces_encontrada")]
        assert r.hallazgos == counts.get(r.id, 0)


def test_grouping_keeps_real_sizes_over_many_rounds(spark):
    chain = spark.createDataFrame([(f"v{i * 37 % 101:03}", f"v{(i + 1) * 37 % 101:03}") for i in range(100)], "a string, b string")
    links = connected_groups(chain)
    assert {tuple(r) for r in links.collect()} == {(f"v{i:03}", "v000") for i in range(1, 101)}
    estimate = links._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert len(str(estimate)) < 8
