"""Worked cases of the jobs' rules, over small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cantera.functions.keys import domain_key, name_key
from cantera.operators import call_log, changes, coverage, matching, quality, sales, spend
from cantera.plans import missions
from cantera.session import new_output_dir
from cantera.sources.sinks import append_log, read_log, write_snapshot
from cantera.sources.tables import Tables
from cantera.streaming import device_sync


def test_name_key(spark):
    cases = {"Constructora del Sur S.A.": "constructora   sur", "Núñez SRL": "n ñez", "Piñel Obras": "piñel obras", "La": "", None: ""}
    rows = spark.createDataFrame([(k,) for k in cases], "nombre string").select("nombre", name_key("nombre").alias("clave"))
    assert {r.nombre: r.clave for r in rows.collect()} == cases


def test_domain_key(spark):
    cases = {
        "https://www.Example.com/a": "example.com",
        "example.com:8080/a": "example.com:8080",
        "example.com?x=1": "example.com?x=1",
        " http://example.com": " http:",
        "acme.wixsite.com": "acme.wixsite.com",
        "http://gmail.com": None,
        "": None,
        None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "web string").select("web", domain_key("web").alias("dominio"))
    assert {r.web: r.dominio for r in rows.collect()} == cases


def test_domains_per_province_are_exact_and_null_is_a_group(spark):
    rows = [("p1", "a.com"), ("p1", "http://a.com/x"), ("p1", "b.com"), (None, "a.com"), ("p2", "gmail.com")]
    got = matching.distinct_domains_approx(spark.createDataFrame(rows, "provincia_id string, web string"))
    assert {tuple(r) for r in got.collect()} == {("p1", 2), (None, 1)}


def test_coverage_of_a_tiny_estimate_does_not_overflow(spark):
    localities = spark.createDataFrame([("l", "L", "d", None, [])], "id string, nombre string, partido_id string, ultimo_barrido timestamp, tipos_barridos array<string>")
    districts = spark.createDataFrame([("d", "D", "p")], "id string, nombre string, provincia_id string")
    provinces = spark.createDataFrame([("p", "P")], "id string, nombre string")
    sources = spark.createDataFrame([("l", None, 1, "s", dt.date(2024, 1, 1), "padron_oficial")], "localidad_id string, tipo_empresa string, cantidad int, fuente_nombre string, fuente_fecha date, metodo string")
    companies = spark.range(1200).select(F.lit("l").alias("localidad_id"), F.lit(True).alias("activa"), F.lit("cliente").alias("estado"))
    row = coverage.locality_coverage(localities, districts, provinces, sources, companies).first()
    assert (row.encontradas, row.estimadas, row.cobertura_pct, row.pendientes) == (1200, 1, None, 0)


def test_key_conflicts_keep_the_first_company(spark, sf001):
    schema = spark.read.parquet(f"{sf001}/empresas.parquet").schema
    base = dict.fromkeys(schema.names)
    rows = [
        base | {"id": "a", "web": "http://firma.com", "fecha_alta": dt.datetime(2024, 1, 1), "cuit_verificado": False, "activa": True},
        base | {"id": "b", "web": "firma.com/b", "fecha_alta": dt.datetime(2024, 2, 1), "cuit_verificado": False, "activa": True},
        base | {"id": "c", "web": "gmail.com", "fecha_alta": dt.datetime(2024, 2, 1), "cuit_verificado": False, "activa": True},
        base | {"id": "d", "web": "gmail.com", "fecha_alta": dt.datetime(2024, 2, 1), "cuit_verificado": False, "activa": True},
    ]
    got = quality.company_key_conflicts(spark.createDataFrame([tuple(r.values()) for r in rows], schema)).collect()
    assert [(r.id, r.valor, r.superviviente) for r in got] == [("b", "firma.com", "a")]


def test_an_empty_snapshot_and_an_empty_log_read_back(spark):
    rows = spark.createDataFrame([], "id string, creado timestamp, rechazada boolean")
    assert write_snapshot(rows, new_output_dir(spark, "empty"), ["rechazada"]).count() == 0
    log = new_output_dir(spark, "empty_log")
    append_log(rows, log, "b1", F.to_date("creado"))
    assert read_log(spark, log, rows.schema).count() == 0


def test_spend_counts_each_call_once_per_finding(spark):
    calls = spark.createDataFrame(
        [("m", dt.datetime(2024, 1, 5), None, 2.0), ("m", dt.datetime(2024, 1, 6), 1.0, 9.0), (None, dt.datetime(2024, 1, 7), 4.0, 4.0)],
        "mision_id string, creado timestamp, actual_cost_usd double, estimated_cost_usd double",
    ).withColumns({c: F.col(c).cast("decimal(12,6)") for c in ("actual_cost_usd", "estimated_cost_usd")})
    findings = spark.createDataFrame([("m", "e1", "aceptado"), ("m", "e2", "aceptado")], "mision_id string, empresa_id string, estado string")
    row = spend.cost_per_company(calls, findings).first()
    assert (float(row.gasto_usd), row.empresas_nuevas) == (10.0, 2)
    assert float(spend.cost_per_company(calls, findings, fan_out=False).first().gasto_usd) == 7.0


def test_each_micro_batch_writes_its_companies(spark, sf001):
    t = Tables(spark, sf001)
    out = new_output_dir(spark, "stream_snapshot")
    feed = t.cambios_dispositivo
    for epoch, part in enumerate((feed.where("seq % 2 = 0"), feed.where("seq % 2 = 1"))):
        device_sync.apply_batch(spark, part, epoch, t.empresas, out, dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc))
        part_rows = spark.read.parquet(f"{out}/companies/epoch={epoch}")
        winners = spark.read.parquet(f"{out}/winners").where(F.col("epoch") == epoch)
        assert set(part_rows.columns) == set(t.empresas.columns)
        assert part_rows.select("origen_local_id").distinct().count() == winners.count() > 0


def test_released_missions_are_counted(spark, sf001):
    released = missions.release_stale_missions(spark, sf001)
    assert released.count() > 0


LOG_ROW = "id long, creado timestamp, accion string, entidad string, entidad_id string, valor_antes string, valor_despues string"


def state(name):
    return f'{{"estado": "{name}"}}'


def log_rows(spark, rows):
    moment = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(i, moment + dt.timedelta(hours=h), *rest) for i, h, *rest in rows], LOG_ROW)


def test_sales_states(spark):
    """Made-up log: a company is created, moves twice on one day and once ten days later."""
    log = log_rows(spark, [
        (1, 0, "insert", "empresas", "a", None, state("nueva")),
        (2, 12, "update", "empresas", "a", state("nueva"), state("vista")),
        (3, 13, "update", "empresas", "a", state("vista"), state("vista")),
        (4, 18, "update", "empresas", "a", state("vista"), state("nueva")),
        (5, 258, "update", "empresas", "a", state("nueva"), state("vista")),
        (6, 259, "update", "empresas", "a", "broken", state("nueva")),
        (7, 260, "update", "empresas", "b", state("x"), state("y")),
    ])
    moves = {(r.estado, r.siguiente): (r.cambios, r.medidos, r.dias_media) for r in sales.sales_state_moves(log).collect()}
    assert moves == {("nueva", "vista"): (2, 2, 5.25), ("vista", "nueva"): (1, 1, 0.25), ("x", "y"): (1, 0, None)}

    day = dt.date(2025, 1, 1)
    seen = dt.datetime(2025, 1, 1, 19, tzinfo=dt.timezone.utc)
    signals = [("t", "a", seen, day, 10), ("t", "a", seen, day, 9), ("t", None, seen, day, 9), ("t", "c", seen, day, 9)]
    senales = spark.createDataFrame(signals, "tipo string, empresa_id string, fecha_deteccion timestamp, fecha_evento date, ventana_dias smallint")
    got = {r.ventana_dias: (r.senales, r.con_empresa, r.convertidas, str(r.tasa)) for r in sales.signal_conversion(senales, log).collect()}
    assert got == {10: (1, 1, 1, "1.0000"), 9: (3, 2, 0, "0.0000")}


def test_approval_requests(spark):
    """Made-up requests: mended, deleted, unreadable, and in the wrong letter case."""
    good = '{"tipo": "fusion", "estado": "pendiente", "descripcion": "", "carga": {}}'
    log = log_rows(spark, [
        (1, 0, "insert", "aprobaciones", "mended", None, "{}"),
        (2, 1, "update", "aprobaciones", "mended", "{}", good),
        (3, 0, "insert", "aprobaciones", "gone", None, "{}"),
        (4, 1, "delete", "aprobaciones", "gone", "{}", None),
        (5, 0, "insert", "aprobaciones", "unreadable", None, '{"tipo": "fusion"'),
        (6, 0, "insert", "aprobaciones", "case", None, good.replace("fusion", "Fusion").replace("{}", "null")),
    ])
    flagged = quality.with_violations(quality.approval_requests(log), quality.approval_rules())
    assert {r.id: r.motivos for r in flagged.collect()} == {
        "mended": [],
        "unreadable": ["carga_null", "descripcion_null", "estado_invalido", "tipo_invalido"],
        "case": ["carga_null", "tipo_invalido"],
    }


def test_load_calls(spark):
    """Made-up calls: resent, retried, and one whose cost is no number."""
    schema = "id string, request_id string, costo decimal(12,6), creado timestamp"
    at = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([("a", "r1", None, at), ("b", None, None, at)], schema)
    log = [("a", "r9", "2", "2025-01-01T00:00:00Z"), ("c", "r1", "2", "2025-01-02T00:00:00Z"), ("d", "r2", "2", "2025-01-03T00:00:00Z"),
           ("e", "r2", "2", "2025-01-02T00:00:00Z"), ("f", None, "2", "2025-01-02T00:00:00Z"), ("g", None, "2", "2025-01-02T00:00:00Z"),
           ("h", "r3", "two", "2025-01-02T00:00:00Z"), ("g", None, "2", "2025-01-02T00:00:00Z")]
    incoming = spark.createDataFrame(log, "id string, request_id string, costo string, creado string")
    rows = sorted((r.id, r.insertada) for r in call_log.load_calls(stored, incoming).collect())
    assert rows == [("a", False), ("c", False), ("d", False), ("e", True), ("f", True), ("g", False), ("g", True), ("h", False)]


def test_insert_missing_adds_a_repeated_key_once(spark):
    target, incoming = (spark.createDataFrame(rows, "k int, v int") for rows in ([(1, 1)], [(1, 2), (2, 3), (2, 3)]))
    assert sorted(map(tuple, changes.insert_missing(target, incoming, ["k"]).collect())) == [(1, 1), (2, 3)]
