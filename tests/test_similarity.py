"""The trigram similarity join against a brute-force comparison of every pair."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from cantera.operators import matching
from cantera.operators.matching import best_similar


def py_trigrams(text):
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    return {("  " + w + " ")[i : i + 3] for w in words for i in range(len(w) + 1)}


def brute_force(left, right, threshold=Decimal("0.3")):
    right_sets = [(key, py_trigrams(text)) for key, text in right if text is not None]
    out = {}
    for key, text in left:
        g = py_trigrams(text)
        if text is None or not g:
            continue
        best = None
        for rkey, rg in right_sets:
            if not rg:
                continue
            inter, uni = len(g & rg), len(g | rg)
            if Decimal(inter) < threshold * uni:
                continue
            cand = (-Decimal(inter) / Decimal(uni), rkey, inter, uni)
            if best is None or cand[:2] < best[:2]:
                best = cand
        if best is not None:
            sim = (Decimal(100 * best[2]) / Decimal(best[3])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            out[key] = (best[1], sim)
    return out


def made_up_names(seed, n):
    # Made-up firm names for the test, drawn from a small vocabulary so that
    # many pairs share trigrams and many similarities tie.
    rnd = random.Random(seed)
    words = ["Servicios", "Viales", "Baelrí", "Baña", "Obras", "Constructora", "Norte", "Sur", "Piñel", "Núñez", "del", "Hnos"]
    forms = ["S.R.L.", "s.r.l", "SRL", "S.A.", "", "  ", "\tSA"]
    return [
        " ".join(rnd.sample(words, rnd.randint(1, 4))) + " " + rnd.choice(forms) for _ in range(n)
    ]


@pytest.fixture(scope="module")
def pairs():
    left = [("f0", "Servicios Viales Baelrí s.r.l"), ("f1", None), ("f2", "--"), ("f3", "SERVICIOS viales baelri")]
    left += [(f"f{i + 4}", name) for i, name in enumerate(made_up_names(1, 50))]
    right = [("e27", "Servicios Viales Baña S.R.L."), ("e93", "Servicios Viales Baelrí SRL"), ("e00", None), ("e01", "")]
    right += [(f"e{i + 100}", name) for i, name in enumerate(made_up_names(2, 40))]
    return left, right


@pytest.mark.parametrize(
    "levels",
    [(Decimal("0.8"), Decimal("0.65"), Decimal("0.5")), (Decimal("0.75"),), (Decimal("0.9"), Decimal("0.75"), Decimal("0.6"), Decimal("0.45")), ()],
    ids=["default", "three-quarters", "four-levels", "one-level"],
)
def test_best_similar_equals_brute_force(spark, pairs, levels):
    left, right = pairs
    ldf = spark.createDataFrame(left, "id string, nombre string")
    rdf = spark.createDataFrame(right, "id string, nombre string")
    got = {r[0]: (r[1], r[2]) for r in best_similar(ldf, "id", "nombre", rdf, "id", "nombre", levels=levels).collect()}
    assert got == brute_force(left, right)
    assert got["f0"] == ("e27", Decimal("75.00"))


def compared(monkeypatch):
    """The plans of all results that the module writes, by their columns."""
    plans = []
    monkeypatch.setattr(matching, "durable", lambda df: (plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString())), df.checkpoint())[1])
    return plans


def test_no_task_gets_all_names_to_compare(spark, pairs, monkeypatch):
    plans = compared(monkeypatch)
    ldf, rdf = (spark.createDataFrame(side, "id string, nombre string") for side in pairs)
    assert best_similar(ldf, "id", "nombre", rdf, "id", "nombre").count() == len(brute_force(*pairs))
    found = [plan for columns, plan in plans if columns == ["g", "b"]]
    assert found and not any("Broadcast" in plan for plan in found)


def test_triage_sends_no_task_all_names(spark, pairs, monkeypatch):
    plans = compared(monkeypatch)
    left, right = pairs
    findings = spark.createDataFrame([(*row, None, None, "crudo") for row in left], "id string, nombre_crudo string, cuit_crudo string, web_cruda string, estado string")
    companies = spark.createDataFrame([(*row, None, None, False) for row in right], "id string, nombre string, cuit string, web string, cuit_verificado boolean")
    got = {r.hallazgo_id: (r.candidato_de, r.similitud) for r in matching.triage_findings(findings, companies).collect()}
    want = brute_force(left, right)
    assert got == {key: want.get(key, (None, None)) for key, _ in left}
    found = [plan for columns, plan in plans if columns == ["g", "b"]]
    assert found and not any("Broadcast" in plan for plan in found)


def test_triage_broadcasts_no_table(spark, pairs, monkeypatch):
    ran = []
    monkeypatch.setattr(matching, "durable", lambda df: (df.checkpoint(), ran.append(df))[0])
    left, right = pairs
    # Made-up tax ids and domains, some of which match.
    findings = [(*row, f"{30 * 10**9 + i}", f"firm{i}.ar", "crudo") for i, row in enumerate(left)]
    companies = [(*row, f"{30 * 10**9 + 3 * i}", f"firm{5 * i}.ar", True) for i, row in enumerate(right)]
    result = matching.triage_findings(
        spark.createDataFrame(findings, "id string, nombre_crudo string, cuit_crudo string, web_cruda string, estado string"),
        spark.createDataFrame(companies, "id string, nombre string, cuit string, web string, cuit_verificado boolean"),
    )
    assert {r.estado_nuevo for r in result.collect()} >= {"duplicado", "revision"}
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (*ran, result)]
    assert all("isFinalPlan=true" in plan for plan in plans if "Join" in plan)
    assert sum("SortMergeJoin" in plan for plan in plans) > 2 and not any("Broadcast" in plan for plan in plans)
