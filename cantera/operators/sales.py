"""Sales states of companies, as the change log tells them.

A company enters a sales state when it is created or when a save changes its ``estado``.
Saves that leave the state as it was, and log rows whose images are unreadable or lack it, say nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera.functions.money import ratio
from cantera.functions.time import utc_date
from cantera.operators.signals import with_signal_expiry


def state_entries(log: DataFrame) -> DataFrame:
    """One row each time a company enters a state: ``siguiente``, and ``anterior``, null at its creation."""
    before, after = (F.get_json_object(image, "$.estado") for image in ("valor_antes", "valor_despues"))
    created = F.col("accion") == "insert"
    return (
        log.where((F.col("entidad") == "empresas") & F.col("entidad_id").isNotNull() & F.col("accion").isin("insert", "update"))
        .select("id", "creado", F.col("entidad_id").alias("empresa"), F.when(~created, before).alias("anterior"), after.alias("siguiente"), created.alias("alta"))
        .where(F.col("siguiente").isNotNull() & (F.col("alta") | (F.col("anterior") != F.col("siguiente"))))
        .drop("alta")
    )


def signal_conversion(senales: DataFrame, log: DataFrame) -> DataFrame:
    """Share of signals, by type and window, whose company changed state within the window.

    A company's changes are reduced to the last one of each day, so that a signal meets one
    list, no longer than the log has days, however often the company changed.
    """
    days = (
        state_entries(log).where("anterior is not null")
        .groupBy("empresa", utc_date("creado").alias("dia")).agg(F.max("creado").alias("ultimo"))
        .groupBy("empresa").agg(F.collect_list(F.struct("dia", "ultimo")).alias("dias"))
    )
    inside = F.exists("dias", lambda d: (d["ultimo"] >= F.col("fecha_deteccion")) & (d["dia"] <= F.col("vence")))
    # compared null-safe, so that Spark shuffles both sides and can split a hot company's signals
    judged = with_signal_expiry(senales).join(days, F.col("empresa_id").eqNullSafe(F.col("empresa")), "left")
    return (
        judged.groupBy("tipo", "ventana_dias")
        .agg(F.count("*").alias("senales"), F.count("empresa_id").alias("con_empresa"), F.count_if(inside).alias("convertidas"))
        .withColumn("tasa", ratio(F.col("convertidas"), F.col("senales"), 4, 10))
    )


SIGNAL_CONVERSION_SQL = """
with images as (
  select entidad_id, creado,
         case when json_valid(valor_antes) then json_extract_string(valor_antes, '$.estado') end as old,
         case when json_valid(valor_despues) then json_extract_string(valor_despues, '$.estado') end as new
  from audit_logs where entidad = 'empresas' and accion = 'update'),
judged as (
  select s.*, exists (select 1 from images i
                      where i.entidad_id = s.empresa_id and i.old <> i.new and i.creado >= s.fecha_deteccion
                        and (i.creado at time zone 'UTC')::date <= s.fecha_evento + s.ventana_dias::integer) as hit
  from senales s)
select tipo, ventana_dias, count(*) as senales, count(empresa_id) as con_empresa, count(*) filter (hit) as convertidas,
       round(count(*) filter (hit)::decimal(18,0) / count(*), 4)::decimal(10,4) as tasa
from judged group by tipo, ventana_dias
"""


def sales_state_moves(log: DataFrame) -> DataFrame:
    """How often companies move from one state to another and how long they stay before.

    A move is measured if the company's last entry before it is into the state that it leaves.
    That entry is looked up within the company's day, then among the last entries of its earlier
    days, so that no task has to order all entries of a busy company.
    """
    entries = state_entries(log).withColumn("dia", utc_date("creado"))
    entry = F.struct("creado", F.col("siguiente").alias("estado"))
    earlier_days = (
        entries.groupBy("empresa", "dia").agg(F.max_by(entry, F.struct("creado", "id")).alias("ultima"))
        .withColumn("previa", F.lag("ultima").over(Window.partitionBy("empresa").orderBy("dia"))).drop("ultima")
    )
    same_day = F.lag(entry).over(Window.partitionBy("empresa", "dia").orderBy("creado", "id"))
    stay = (F.unix_micros("creado") - F.unix_micros("entrada.creado")) / F.lit(86_400_000_000)
    return (
        entries.withColumn("mismo_dia", same_day).join(earlier_days, ["empresa", "dia"])
        .withColumn("entrada", F.coalesce("mismo_dia", "previa")).where("anterior is not null")
        .withColumn("dias", F.when(F.col("entrada.estado") == F.col("anterior"), stay))
        .groupBy(F.col("anterior").alias("estado"), "siguiente")
        .agg(F.count("*").alias("cambios"), F.count("dias").alias("medidos"), F.avg("dias").alias("dias_media"))
    )


SALES_STATE_MOVES_SQL = """
with images as (
  select id, entidad_id, creado, accion,
         case when accion = 'update' and json_valid(valor_antes) then json_extract_string(valor_antes, '$.estado') end as old,
         case when json_valid(valor_despues) then json_extract_string(valor_despues, '$.estado') end as new
  from audit_logs where entidad = 'empresas' and entidad_id is not null and accion in ('insert', 'update')),
ordered as (
  select *, lag(new) over w as entered, lag(creado) over w as since
  from images where new is not null and (accion = 'insert' or old <> new)
  window w as (partition by entidad_id order by creado, id))
select old as estado, new as siguiente, count(*) as cambios, count(*) filter (entered = old) as medidos,
       avg((epoch_us(creado) - epoch_us(since)) / 86400000000.0) filter (entered = old) as dias_media
from ordered where old is not null group by old, new
"""
