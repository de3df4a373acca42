"""Loads, imports, triage and the sync's buckets on small rows; all of them are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cantera.operators import changes, geography, keys, matching
from cantera.plans import changes as change_jobs
from cantera.session import new_output_dir
from cantera.sources.files import read_gazetteer_csv
from cantera.sources.tables import Tables
from cantera.streaming import device_sync

AS_OF = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def test_gazetteer_csv(spark, tmp_path):
    lines = ["﻿id, nombre ,provincia", '"01","La ""Nueva""", Salta', "", "02,  Añatuya", ",,", '03,"Uno, Dos",""']
    (tmp_path / "places.csv").write_text("\n".join(lines), encoding="utf-8")
    rows = read_gazetteer_csv(spark, str(tmp_path / "places.csv"))
    assert rows.columns == ["id", "nombre", "provincia"]
    assert sorted(map(tuple, rows.collect())) == [("01", 'La "Nueva"', "Salta"), ("02", "Añatuya", ""), ("03", "Uno, Dos", "")]


def test_localities_need_a_known_district(spark, sf0001):
    t = Tables(spark, sf0001)
    district = t.partidos.where("codigo_indec is not null").orderBy("id").first()
    rows = [("9001", "Nueva", district.codigo_indec, "-34.1234567", "x"), ("9002", "Perdida", "00000", "1", "1"), ("9003", "Sin partido", "", "1", "1")]
    csv = spark.createDataFrame(rows, "id string, nombre string, departamento_id string, centroide_lat string, centroide_lon string")
    loaded, rejects = geography.load_localities(csv, t.partidos, t.localidades)
    assert sorted(map(tuple, rejects.collect())) == [("Perdida", "9002", "departamento_desconocido"), ("Sin partido", "9003", "departamento_desconocido")]
    assert loaded.count() == t.localidades.count() + 1
    new = loaded.where("codigo_indec = '9001'").first()
    assert (new.partido_id, new.lat, new.lng) == (district.id, Decimal("-34.123457"), None)
    again, _ = geography.load_localities(csv, t.partidos, loaded)
    assert again.exceptAll(loaded).isEmpty() and loaded.exceptAll(again).isEmpty()


def test_districts_are_typed_and_need_a_known_province(spark):
    provinces = spark.createDataFrame([("b", "Buenos Aires"), ("c", "Córdoba")], "id string, nombre string")
    schema = "id string, provincia_id string, codigo_indec string, nombre string, tipo string, poblacion int, creado timestamp"
    old = spark.createDataFrame([("x", "c", "1", "Río Cuarto", "?", 5, AS_OF)], schema)
    csv = spark.createDataFrame([("06", "Tigre", "BUENOS AIRES"), ("14", "Río Cuarto", "cordoba"), ("99", "Atlantis", "Mar")], "codigo string, nombre string, provincia string")
    loaded, rejects = geography.load_districts(csv, provinces, old)
    assert {(r.nombre, r.codigo_indec, r.tipo) for r in loaded.collect()} == {("Tigre", "06", "partido"), ("Río Cuarto", "14", "departamento")}
    assert loaded.where("nombre = 'Río Cuarto'").first().id == "x" and [r.nombre for r in rejects.collect()] == ["Atlantis"]


def test_nested_geography_is_flattened_with_district_types(spark):
    provinces = spark.createDataFrame([("b", "Buenos Aires"), ("a", "Ciudad Autónoma de Buenos Aires"), ("s", "Salta")], "id string, nombre string")
    nested = [("Buenos Aires", {"Tigre": ["Don Torcuato", "Delta"]}), ("Ciudad Autónoma de Buenos Aires", {"Comuna 1": ["Retiro"]}), ("Salta", {"Anta": []})]
    rows = geography.flatten_geography(spark.createDataFrame(nested, "provincia string, partidos map<string,array<string>>"), provinces).collect()
    found = {tuple(v for v in r if v in {"Tigre", "Delta", "Don Torcuato", "Comuna 1", "Retiro", "partido", "comuna"}) for r in rows}
    assert {frozenset(f) for f in found} >= {frozenset({"Tigre", "Delta", "partido"}), frozenset({"Tigre", "Don Torcuato", "partido"}), frozenset({"Comuna 1", "Retiro", "comuna"})}


def test_canonical_companies_have_fresh_keys(spark):
    rows = [("1", "Grúas del Sur S.R.L.", "HTTPS://www.Gruas.ar/x"), ("2", None, "gmail.com"), ("3", "Ñandú", None)]
    companies = spark.createDataFrame(rows, "id string, nombre string, web string").withColumns({c: F.lit("stale") for c in ("nombre_normalizado", "dominio")}).withColumn("actualizado", F.lit(None).cast("timestamp"))
    got = {r.id: (" ".join(r.nombre_normalizado.split()), r.dominio) for r in keys.canonicalize_companies(companies, AS_OF).collect()}
    assert got == {"1": ("gr as sur", "gruas.ar"), "2": ("", None), "3": ("ñand", None)}


def test_triage_decides_by_tax_id_then_domain_then_name(spark):
    companies = [("e1", "Constructora Universal", "30111111112", True, "https://one.ar"), ("e2", "Vial Norte", "30222222223", False, "two.ar"), ("e3", "Puentes", None, False, "one.ar/x"), ("e4", "Otra", None, False, "gmail.com")]
    empresas = spark.createDataFrame(companies, "id string, nombre string, cuit string, cuit_verificado boolean, web string")
    findings = [
        ("a", "crudo", "Any", "30-11111111-2", "two.ar"),  # the tax id decides before the domain
        ("b", "crudo", "Any", "30-22222222-3", "http://ONE.ar"),  # unverified tax ids don't count; the greatest id of the domain
        ("c", "crudo", "Constructora Universál SA", None, "gmail.com"),
        ("d", "crudo", "Zzz qqq", None, None),
        ("e", "crudo", None, None, None),
        ("f", "validado", "Puentes", None, None),
    ]
    hallazgos = spark.createDataFrame(findings, "id string, estado string, nombre_crudo string, cuit_crudo string, web_cruda string")
    got = {r.hallazgo_id: r for r in matching.triage_findings(hallazgos, empresas).collect()}
    assert {i: (r.estado_nuevo, r.empresa_id, r.candidato_de) for i, r in got.items()} == {
        "a": ("duplicado", "e1", None),
        "b": ("duplicado", "e3", None),
        "c": ("revision", None, "e1"),
        "d": ("validado", None, None),
        "e": ("validado", None, None),
    }
    assert 60 < got["c"].similitud < 100 and got["d"].similitud is None


def test_an_empty_history_gives_an_empty_log(spark, sf0001, tmp_path):
    Tables(spark, sf0001).empresa_historial.limit(0).write.parquet(f"{tmp_path}/empresa_historial.parquet")
    assert change_jobs.append_audit_log(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(("claims", "actor"), [({"role": "service_role"}, ("agente", None)), ({"role": "authenticated", "sub": "u1"}, ("humano", "u1")), ({}, ("sistema", None))])
def test_claims_tell_who_acted(spark, claims, actor):
    before = spark.createDataFrame([("1", "a"), ("2", "b")], "id string, v string")
    after = spark.createDataFrame([("1", "a"), ("3", None)], "id string, v string")
    rows = changes.audit_changes(before, after, **changes.claims_actor(claims)).collect()
    assert {(r.entidad_id, r.accion) for r in rows} == {("2", "delete"), ("3", "insert")}
    assert {(r.actor_tipo, r.actor_id) for r in rows} == {actor}


def test_a_sync_batch_reads_only_its_own_buckets(spark, sf001):
    t = Tables(spark, sf001)
    out = new_output_dir(spark, "bucketed_sync")
    companies = device_sync.keyed_companies(spark, t.empresas, out)
    assert companies.count() == t.empresas.where("origen_local_id is not null").count()
    device_sync.apply_batch(spark, t.cambios_dispositivo, 0, companies, out, AS_OF)
    own = companies.where(F.col("bucket").isin(3))
    winners = device_sync.stored_winners(spark, out, buckets=[3])
    for part in (own, winners):
        assert part.inputFiles() and part.count() > 0
        plan = part._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(bucket" in plan
    ids = [r.origen_local_id for r in winners.select("origen_local_id").collect()]
    assert set(spark.createDataFrame([(i,) for i in ids], "origen_local_id string").select(device_sync.bucket()).distinct().collect()) == {(3,)}


def test_attached_parents_are_unique(spark):
    parents = spark.createDataFrame([("1", "AR"), ("2", "UY"), ("3", "UY")], "id string, codigo string")
    rows = spark.createDataFrame([("a",), ("b",)], "nombre string")
    attached = changes.attach_parent(rows, parents, F.col("codigo") == "AR", "pais_id")
    assert sorted(map(tuple, attached.collect())) == [("a", "1"), ("b", "1")]
    for code, reason in (("UY", "several"), ("BR", "none")):
        with pytest.raises(ValueError, match=reason):
            changes.attach_parent(rows, parents, F.col("codigo") == code, "pais_id")
