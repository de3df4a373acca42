"""Undoing enrichments and what placing companies logs; histories that a test writes itself are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cantera.operators import history, placing
from cantera.sources.tables import Tables

SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
STATES = {"no_investigada", "investigada", "calificada", "cliente", "descartada"}


def plain_undo(companies, rows, places):
    """Fields and the values they get back, by walking each field's history from its end."""
    changes = defaultdict(list)
    for r in rows:
        if r.campo in history.UNDONE_FIELDS:
            changes[r.empresa_id, r.campo].append(r)
    undone, refused = defaultdict(dict), set()
    for (company, field), log in changes.items():
        last = None
        for r in sorted(log, key=lambda r: (r.creado, r.id), reverse=True):
            if r.tipo != "enriquecimiento" or r.creado.replace(tzinfo=dt.timezone.utc) < SINCE:
                break
            last = r
        if last is None or company not in companies:
            continue
        try:
            value = json.loads(last.valor_antes if last.valor_antes is not None else "null")
        except ValueError:
            value = 0
        known = field != "estado" or value in STATES
        if isinstance(value, str | None) and known and (field != "localidad_id" or value is None or value in places):
            undone[company][field] = value
        else:
            refused.add((company, field))
    return undone, refused


@pytest.fixture(scope="module")
def tables(spark, sf001):
    t = Tables(spark, sf001)
    rows = [
        ("1", "telefono", "enriquecimiento", '"a\\"ñ"', 1), ("2", "telefono", "enriquecimiento", '"b"', 2),
        ("3", "email", "enriquecimiento", "12", 1), ("4", "web", "enriquecimiento", '"open', 1),
        ("5", "estado", "enriquecimiento", "null", 1), ("6", "localidad_id", "enriquecimiento", '"nowhere"', 1),
        ("7", "responsable", "enriquecimiento", '"x"', 1), ("8", "responsable", "nota", None, 1),
        ("9", "direccion", "nota", '"x"', 1), ("a", "direccion", "enriquecimiento", None, 2), ("b", "nombre", "enriquecimiento", '"x"', 2),
    ]
    own = spark.createDataFrame(rows, "id string, campo string, tipo string, valor_antes string, at int")
    own = own.withColumns({"creado": F.lit(SINCE) + F.make_dt_interval(secs=F.col("at")), "empresa_id": F.lit(t.empresas.agg(F.min("id")).first()[0])}).drop("at")
    return t.empresas, t.empresa_historial.unionByName(own, allowMissingColumns=True), t.localidades


def test_enrichments_are_undone_but_for_later_changes(tables):
    empresas, historial, localidades = tables
    before = {r.id: r for r in empresas.collect()}
    undone, refused = plain_undo(before, historial.collect(), {r.id for r in localidades.collect()})
    done = history.undo_enrichments(empresas, historial, localidades, SINCE)
    report = {r.id: r for r in done.report.collect()}
    after = {r.id: r for r in done.empresas.collect()}
    assert set(report) == set(undone) and len(undone) > 5 and len(after) == len(before)
    for i, old in before.items():
        want = {c: undone.get(i, {}).get(c, old[c]) for c in history.UNDONE_FIELDS}
        assert {c: after[i][c] for c in want} == want
        if i in undone:
            assert report[i].deshechos == sorted(undone[i]) and {c: report[i][c] for c in want} == want
    assert {(r.empresa_id, r.campo) for r in done.refused.collect()} == refused and len(refused) >= 4
    logged = {(r.empresa_id, r.campo): (json.loads(r.valor_antes), json.loads(r.valor_despues)) for r in done.log.collect()}
    assert logged == {(i, c): (before[i][c], v) for i, fields in undone.items() for c, v in fields.items()}
    again = history.undo_enrichments(done.empresas, historial.unionByName(done.log), localidades, SINCE)
    assert again.report.isEmpty()


def test_placing_logs_each_changed_field(spark, sf001):
    t = Tables(spark, sf001)
    done = placing.place_companies(t.empresas, t.hallazgos, t.localidades, t.partidos, t.provincias, t.empresa_historial.schema)
    before, after = ({r.id: r for r in df.collect()} for df in (t.empresas, done.empresas))
    placed = {r.id: r for r in done.places.collect()}
    fields = (*placing.PLACE, "geo_precision")
    assert placed and len(after) == len(before) and all(after[i].geo_precision == "localidad" for i in placed)
    assert {i for i in before if before[i].localidad_id != after[i].localidad_id} == set(placed)
    log = {(r.empresa_id, r.campo): (r.tipo, json.loads(r.valor_antes), json.loads(r.valor_despues)) for r in done.log.collect()}
    assert log == {(i, c): ("enriquecimiento", before[i][c], after[i][c]) for i in placed for c in fields if before[i][c] != after[i][c]}
