"""Jobs whose result no single SQL statement states: checked against plain-Python
versions of their rules, exact round trips, rank bounds or held-out accuracy."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.functions.keys import GENERIC_DOMAINS
from cantera.operators import changes as changes_ops
from cantera.operators import keys
from cantera.plans import changes, missions, quality
from cantera.session import new_output_dir
from cantera.sources.sinks import append_log, read_log
from cantera.sources.tables import conform_table

# --- plain-Python versions of the matching keys --------------------------------

_NOISE = re.compile(
    r"\b(s\.?a\.?s?|s\.?r\.?l\.?|sociedad anonima|sociedad de responsabilidad limitada"
    r"|ltda|inc|corp|el|la|los|las|de|del)\b"
)


def py_name_key(name):
    s = _NOISE.sub(" ", (name or "").lower())
    return re.sub(r"[^a-z0-9ñ ]", " ", s).strip(" ")


def py_raw_domain(web):
    s = re.sub(r"^www\.", "", re.sub(r"^https?://", "", (web or "").lower()))
    s = s.split("/", 1)[0]
    return s or None


def py_domain_key(web):
    d = py_raw_domain(web)
    return None if d in GENERIC_DOMAINS else d


def py_fold(text):
    s = unicodedata.normalize("NFD", (text or "").lower())
    s = "".join(ch for ch in s if not 0x300 <= ord(ch) <= 0x36F)
    s = re.sub(r"[^a-z0-9 ]", " ", s)
    return re.sub(" +", " ", s).strip(" ")


def py_trim(text):
    return re.sub(r"^[\s\ufeff]+|[\s\ufeff]+$", "", text or "")


def read_pandas(root, name, columns):
    return pd.read_parquet(os.path.join(root, f"{name}.parquet"), columns=columns)


# --- name key -------------------------------------------------------------------


def test_name_key_examples(spark):
    rows = [("1", "Constructora del Sur S.A."), ("2", "Núñez SRL"), ("3", "Piñel Obras"), ("4", "La"), ("5", None)]
    df = spark.createDataFrame(rows, "id string, nombre string")
    got = {r.id: r.nombre_normalizado for r in keys.company_name_keys(df).collect()}
    assert got == {"1": "constructora   sur", "2": "n ñez", "3": "piñel obras", "4": "", "5": ""}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_company_name_key_matches_python(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = {r.id: r.nombre_normalizado for r in quality.company_name_key(spark, root).collect()}
    companies = read_pandas(root, "empresas", ["id", "nombre"])
    want = {i: py_name_key(n) for i, n in zip(companies["id"], companies["nombre"])}
    assert got == want


# --- backup matching and history ------------------------------------------------


def python_backup_actions(root):
    """Latest card per id, its name, and its action against the company keys."""
    feed = read_pandas(root, "cambios_dispositivo", ["seq", "id", "empresa", "nombre", "web", "historial"])
    feed = feed[feed["id"].notna()].sort_values("seq")
    cards = feed.groupby("id", sort=False).tail(1)
    companies = read_pandas(root, "empresas", ["id", "nombre", "web"])
    by_dom, by_name = {}, {}
    for cid, name, web in zip(companies["id"], companies["nombre"], companies["web"]):
        d = py_domain_key(web)
        if d is not None:
            by_dom[d] = max(by_dom.get(d, cid), cid)
        k = py_name_key(name)
        by_name[k] = max(by_name.get(k, cid), cid)
    out = {}
    for card in cards.itertuples():
        name = py_trim(card.empresa) or py_trim(card.nombre)
        if not name:
            out[card.id] = ("omitir", None, card.historial)
            continue
        match = by_dom.get(py_raw_domain(card.web)) or by_name.get(py_fold(name))
        out[card.id] = ("enriquecer" if match else "crear", match, card.historial)
    return out


def _py_iso(text):
    if not text or not re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{3})?(Z|[+-]\d\d:\d\d)", text):
        return None
    try:
        value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


# --- audit diff of the device merge ---------------------------------------------


def _frame(df):
    pdf = df.toPandas()
    return {
        row["id"]: tuple(
            tuple(v) if hasattr(v, "__len__") and not isinstance(v, str) else (None if v is None or v != v else v)
            for k, v in row.items()
            if k not in ("id", "actualizado")
        )
        for row in pdf.to_dict("records")
    }


# --- append-only log ------------------------------------------------------------


def test_append_log_replay_adds_nothing(spark):
    rows = [
        ("a", dt.datetime(2024, 1, 1, 23, 59, 59)),
        ("b", dt.datetime(2024, 1, 2, 0, 0, 0)),
        ("c", dt.datetime(2024, 1, 2, 12, 0, 0)),
        ("c", dt.datetime(2024, 1, 2, 12, 0, 0)),
    ]
    batch = spark.createDataFrame(rows, "id string, creado timestamp")
    path = new_output_dir(spark, "test_log")
    for _ in range(3):
        append_log(batch, path, "b1", F.to_date("creado"))
    log = read_log(spark, path, batch.schema)
    assert sorted((r.id, str(r.dia)) for r in log.collect()) == [
        ("a", "2024-01-01"), ("b", "2024-01-02"), ("c", "2024-01-02"), ("c", "2024-01-02")
    ]
    other = spark.createDataFrame([("d", dt.datetime(2024, 1, 1, 8, 0, 0))], "id string, creado timestamp")
    append_log(other, path, "b2", F.to_date("creado"))
    assert read_log(spark, path, batch.schema).count() == 5


def test_append_audit_log_counts_each_row_once(spark, sf001):
    got = {str(r.dia): r.filas for r in changes.append_audit_log(spark, sf001).collect()}
    hist = read_pandas(sf001, "empresa_historial", ["creado"])
    want = Counter(str(pd.Timestamp(t).date()) for t in hist["creado"])
    assert got == dict(want)


# --- percentiles ----------------------------------------------------------------


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_duration_percentiles_within_one_percent_rank(spark, folder, request):
    root = request.getfixturevalue(folder)
    got = {r.mission_type: r for r in missions.mission_duration_percentiles(spark, root).collect()}
    m = read_pandas(root, "misiones", ["mission_type", "duracion_ms"]).dropna(subset=["duracion_ms"])
    assert set(got) == set(m["mission_type"])
    for mtype, group in m.groupby("mission_type"):
        values = sorted(int(v) for v in group["duracion_ms"])
        n = len(values)
        row = got[mtype]
        assert row.n == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = max(1, -(-int(q * n * 1000) // 1000))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (mtype, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (mtype, q)


# --- conforming rows to a table schema --------------------------------------------


def test_conform_table_casts_and_fills_only_absent_columns(spark):
    schema = T.StructType(
        [
            T.StructField("id", T.StringType()),
            T.StructField("cantidad", T.IntegerType()),
            T.StructField("metodo", T.StringType()),
            T.StructField("activo", T.BooleanType()),
        ]
    )
    rows = spark.createDataFrame([("1", "12", None, "x"), ("2", "doce", "padron_oficial", "y")], "id string, cantidad string, metodo string, extra string")
    out = conform_table(rows, schema, {"metodo": F.lit("sin_datos"), "activo": F.lit(True)})
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in schema]
    assert [tuple(r) for r in out.orderBy("id").collect()] == [("1", 12, None, True), ("2", None, "padron_oficial", True)]


# --- upsert and cascade on small rows ---------------------------------------------


def test_upsert_replaces_listed_columns_and_keeps_ids(spark):
    target = spark.createDataFrame([("t1", "k1", 5, "a"), ("t2", "k2", 7, "b")], "id string, k string, v int, w string")
    incoming = spark.createDataFrame([("i1", "k1", None, "z"), ("i3", "k3", 9, "c")], "id string, k string, v int, w string")
    out = changes_ops.upsert(target, incoming, ["k"], ["v"], target_order=("id",), incoming_order=("id",))
    got = sorted(tuple(r) for r in out.select("id", "k", "v", "w").collect())
    assert got == [("i3", "k3", 9, "c"), ("t1", "k1", None, "a"), ("t2", "k2", 7, "b")]
    again = changes_ops.upsert(out, incoming, ["k"], ["v"], target_order=("id",), incoming_order=("id",))
    assert sorted(tuple(r) for r in again.select("id", "k", "v", "w").collect()) == got


# --- lead scoring -----------------------------------------------------------------


def test_output_dirs_are_fresh(spark):
    a, b = new_output_dir(spark, "x"), new_output_dir(spark, "x")
    assert a != b


# --- continuous device sync -------------------------------------------------------
