"""Sales signals: expiry and the live ranking for follow-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera.functions.time import DEFAULT_AS_OF, instant, utc_date
from cantera.operators.matching import spread_nulls

LIVE_STATES = ("detectada", "verificada")


def with_signal_expiry(senales: DataFrame) -> DataFrame:
    """Add ``vence``: the event date plus the signal's window in days."""
    return senales.withColumn("vence", F.date_add("fecha_evento", F.col("ventana_dias").cast("int")))


SIGNAL_EXPIRY_SQL = """
select id, (fecha_evento + ventana_dias::integer)::date as vence from senales
"""


def expire_signals(senales: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The signals table with live signals past ``vence`` set to ``vencida``.

    A signal is expired when ``vence`` is before the UTC date of ``as_of``.
    """
    today = utc_date(instant(as_of))
    s = with_signal_expiry(senales)
    expired = F.col("estado").isin(*LIVE_STATES) & (F.col("vence") < today)
    return s.withColumn("estado", F.when(expired, F.lit("vencida")).otherwise(F.col("estado")))


def active_signals(senales: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, k: int = 500) -> DataFrame:
    """The k best live signals: score descending (nulls first), newest event, id.

    Ranking runs on the expired-marked table, so only detected or verified
    signals that have not expired take part. The top-k is a distributed
    ordered take; ranks are numbered over at most k rows.
    """
    live = expire_signals(senales, as_of).where(F.col("estado").isin(*LIVE_STATES))
    order = [F.col("puntaje").desc_nulls_first(), F.col("fecha_evento").desc(), F.col("id").asc()]
    top = live.select("id", "tipo", "empresa_id", "puntaje", "fecha_evento", "vence").orderBy(*order).limit(k)
    return top.withColumn("rango", F.row_number().over(Window.orderBy(*order)))


ACTIVE_SIGNALS_SQL = """
with s as (
  select id, tipo, empresa_id, puntaje, fecha_evento, (fecha_evento + ventana_dias::integer)::date as vence, estado
  from senales
)
select id, tipo, empresa_id, puntaje, fecha_evento, vence,
       row_number() over (order by puntaje desc nulls first, fecha_evento desc, id asc)::integer as rango
from s where estado in ('detectada', 'verificada') and vence >= date '2025-07-01'
order by puntaje desc nulls first, fecha_evento desc, id asc limit 500
"""


def link_signals(senales: DataFrame, hallazgos: DataFrame, empresas: DataFrame) -> DataFrame:
    """Signals linked to the company that their findings name; a link that no finding backs goes.

    A signal's findings are the one it names and those that name it. One backs a link if it is
    accepted or a duplicate and names a stored company; the earliest of these decides.
    """
    known = empresas.select(F.col("id").alias("empresa_id"))
    backing = hallazgos.where(F.col("estado").isin("aceptado", "duplicado")).select("id", "senal_id", "creado", "empresa_id").join(known, "empresa_id", "left_semi")
    finding = F.struct("creado", F.col("id").alias("hallazgo_id"), "empresa_id")
    naming = backing.where("senal_id is not null").groupBy(F.col("senal_id").alias("_s")).agg(F.min(finding).alias("_naming"))
    named = backing.select(F.col("id").alias("_h"), finding.alias("_named"))
    joined = senales.join(named, spread_nulls(F.col("hallazgo_id"), F.col("id")).eqNullSafe(F.col("_h")), "left").join(naming, F.col("id") == F.col("_s"), "left")
    decided = joined.withColumn("_first", F.array_min(F.array_compact(F.array("_named", "_naming"))))
    linked = {"hallazgo_id": F.coalesce("_first.hallazgo_id", "hallazgo_id"), "empresa_id": F.col("_first.empresa_id")}
    return decided.withColumns(linked).select(*senales.columns)


LINK_SIGNALS_SQL = """
with b as (select h.* from hallazgos h join empresas e on e.id = h.empresa_id where h.estado in ('aceptado', 'duplicado')),
c as (
  select s.id as senal, b.id, b.empresa_id, b.creado from senales s join b on b.id = s.hallazgo_id
  union
  select b.senal_id, b.id, b.empresa_id, b.creado from b where b.senal_id is not null
),
f as (select senal, arg_min(id, (creado, id)) as hallazgo_id, arg_min(empresa_id, (creado, id)) as empresa_id from c group by senal)
select s.id, coalesce(f.hallazgo_id, s.hallazgo_id) as hallazgo_id, f.empresa_id from senales s left join f on f.senal = s.id
"""
