"""Loading a log of model calls into the cost table, so that no call is charged twice."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera.session import new_output_dir
from cantera.sources.sinks import write_snapshot
from cantera.sources.tables import conform_table


def load_calls(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Insert the log's new calls; returns each log row's id and whether it was ``insertada``.

    ``log`` has the table's columns as text. Rows with a value that doesn't fit the table's
    type are set aside. A call is new if neither its id nor its request is stored; of new rows
    that share a request, or an id, the earliest (creado, then id) is inserted. A null
    request matches nothing. Stored rows never change. Writes the table with the inserted
    rows, and the rows set aside.
    """
    spark, out = stored.sparkSession, new_output_dir(stored.sparkSession, "call_log")
    texts, fields = F.struct(*log.columns).alias("texto"), [f.name for f in stored.schema]
    known = [c for c in fields if c in log.columns]
    fitted = conform_table(log.withColumn("texto", texts), stored.schema.add("texto", log.select(texts).schema["texto"].dataType))
    misfit = reduce(or_, [F.col(c).isNull() & F.col(f"texto.{c}").isNotNull() for c in known])
    rows = write_snapshot(fitted.select(F.struct(*fields).alias("fila"), "texto", misfit.alias("apartada")), f"{out}/log")
    write_snapshot(rows.where("apartada").select("texto.*"), f"{out}/apartadas")

    calls = rows.where("not apartada").select("fila.*")
    by_id = Window.partitionBy("id").orderBy("creado", F.col("request_id").asc_nulls_last())
    fresh = calls.join(stored.select("id"), "id", "left_anti").withColumn("vez", F.row_number().over(by_id)).where("vez = 1").drop("vez")
    with_request = fresh.where("request_id is not null").join(stored.select("request_id"), "request_id", "left_anti")
    first = with_request.groupBy("request_id").agg(F.min_by(F.struct(*fields), F.struct("creado", "id")).alias("fila"))
    new = write_snapshot(first.select("fila.*").unionByName(fresh.where("request_id is null")), f"{out}/nuevas")
    write_snapshot(stored.unionByName(new), f"{out}/costos_ia")

    # of rows repeated under one id, only the first counts as inserted
    turn = F.row_number().over(Window.partitionBy("id").orderBy("apartada", "creado", F.col("request_id").asc_nulls_last()))
    numbered = rows.select(F.col("texto.id").alias("id"), "apartada", "fila.creado", "fila.request_id").withColumn("vez", turn)
    inserted = new.select("id", F.lit(True).alias("nueva"))
    return numbered.join(inserted, "id", "left").select("id", (F.col("nueva").isNotNull() & (F.col("vez") == 1)).alias("insertada"))
