"""Continuous device sync: apply the change feed to companies as it arrives.

The feed is read with Structured Streaming from a folder of change files. Each
micro-batch runs ``apply_batch`` through ``foreachBatch``:

1. the batch's usable changes (no pull echoes, no deletes, an id) are reduced
   to the greatest ``seq`` per prospect id;
2. they are compared with the winners stored by earlier batches for the same
   ids only (a semi-join before any aggregation), and only a change with a
   greater ``seq`` wins, so a late, older change loses whatever its arrival
   time; winners and companies are kept in buckets by a hash of the prospect id,
   and a batch reads only the buckets of its own ids;
3. the new winners are written as this batch's partition of the winners
   table and one audit row per applied change is appended to the audit log.

4. the companies that the batch touched are written, merged, as its part of the
   companies snapshot (``companies/epoch=<id>``).

A micro-batch therefore reads and writes in proportion to its own changes. The compacted
snapshot is the base table merged with all winners (``synced_companies``).

Every output is keyed by the batch (epoch) id: a batch replayed after a
failure replaces its own winners partition and its audit rows are written
once, and the stream's checkpoint records which batches are done, so a
restart resumes without loss or double application. The result therefore
equals the batch merge over the whole feed, for any split of the feed into
batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from cantera.functions.time import DEFAULT_AS_OF, instant, utc_date
from cantera.operators import prospects
from cantera.session import durable
from cantera.sources.sinks import append_log


AUDIT_ROWS = (
    StructType()
    .add("entidad_id", "string").add("accion", "string").add("actor_tipo", "string")
    .add("entidad", "string").add("seq", "long").add("creado", "timestamp")
)


#: Buckets of the stored winners and companies. More let a small batch read less of a large store.
BUCKETS = 32


def bucket(origen_local_id: str = "origen_local_id", buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(origen_local_id), F.lit(buckets)).cast("int")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def stored_winners(
    spark: SparkSession, out: str, before_epoch: int | None = None, keys: DataFrame | None = None, buckets: Sequence[int] | None = None
) -> DataFrame | None:
    """The winning sync row per prospect id over the batches stored so far.

    With ``keys`` (a frame of ``origen_local_id``), only those ids are looked
    up: the stored rows are semi-joined to them before the aggregation. ``buckets``
    names the only ones to read.
    """
    table = _read_or_none(spark, f"{out}/winners")
    if table is None:
        return None
    if before_epoch is not None:
        table = table.where(F.col("epoch") < before_epoch)
    if buckets is not None:
        table = table.where(F.col("bucket").isin(*buckets))
    if keys is not None:
        table = table.join(keys.select("origen_local_id").distinct(), "origen_local_id", "left_semi")
    cols = [c for c in table.columns if c not in ("origen_local_id", "epoch", "bucket")]
    return (
        table.groupBy("origen_local_id")
        .agg(F.max_by(F.struct(*cols), F.col("_seq")).alias("w"))
        .select("origen_local_id", "w.*")
    )


def keyed_companies(spark: SparkSession, base_companies: DataFrame, out: str) -> DataFrame:
    """The companies that came from a device, written in buckets when the sync first starts."""
    path = f"{out}/keyed_companies"
    marker = f"{path}/_SUCCESS"
    try:
        spark.read.text(marker)
    except AnalysisException:
        from_device = base_companies.where(F.col("origen_local_id").isNotNull()).withColumn("bucket", bucket())
        from_device.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(path)
    return spark.read.schema(StructType([*base_companies.schema, StructField("bucket", IntegerType())])).parquet(path)


def apply_batch(
    spark: SparkSession, batch: DataFrame, epoch: int, base_companies: DataFrame, out: str, as_of: dt.datetime
) -> None:
    """Apply one micro-batch of feed rows (see the module notes).

    ``base_companies`` may have a ``bucket`` column, as ``keyed_companies`` gives it; then only
    the batch's own buckets are read.
    """
    incoming = durable(prospects.sync_rows(batch).withColumn("bucket", bucket()))
    own = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if "bucket" in base_companies.columns:
        base_companies = base_companies.where(F.col("bucket").isin(*own)).drop("bucket")
    previous = stored_winners(spark, out, before_epoch=epoch, keys=incoming, buckets=own)
    if previous is None:
        applied = incoming.withColumn("_nuevo", F.lit(True))
    else:
        prev = previous.select("origen_local_id", F.col("_seq").alias("_prev_seq"))
        applied = (
            incoming.join(prev, "origen_local_id", "left")
            .where(F.col("_prev_seq").isNull() | (F.col("_seq") > F.col("_prev_seq")))
            .withColumn("_nuevo", F.col("_prev_seq").isNull())
            .drop("_prev_seq")
        )
    applied = durable(applied)
    (
        applied.drop("_nuevo")
        .withColumn("epoch", F.lit(epoch))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket", "epoch")
        .parquet(f"{out}/winners")
    )
    touched = durable(base_companies.join(applied.select("origen_local_id"), "origen_local_id", "left_semi"))
    merged, _ = prospects.merge_device_changes(touched.select(*base_companies.columns), applied.drop("_nuevo", "bucket"), as_of)
    merged.write.mode("overwrite").parquet(f"{out}/companies/epoch={epoch}")
    owners = touched.select("origen_local_id", F.lit(True).alias("_stored"))
    stamp = instant(as_of)
    audit = applied.join(owners.distinct(), "origen_local_id", "left").select(
        F.col("origen_local_id").alias("entidad_id"),
        F.when(F.col("_nuevo") & F.col("_stored").isNull(), "insert").otherwise("update").alias("accion"),
        F.lit("humano").alias("actor_tipo"),
        F.lit("empresas").alias("entidad"),
        F.col("_seq").alias("seq"),
        stamp.alias("creado"),
    )
    append_log(audit, f"{out}/audit_log", f"epoch-{epoch}", utc_date(stamp))


def run_device_sync(
    spark: SparkSession,
    feed_dir: str,
    base_companies: DataFrame,
    out: str,
    checkpoint: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every change file available under ``feed_dir`` and stop.

    Uses the available-now trigger: all files present are processed (in
    micro-batches of ``max_files_per_trigger`` files), the progress is kept in
    ``checkpoint``, and a later call picks up only files added since.
    """
    schema = spark.read.parquet(feed_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_dir)
    companies = keyed_companies(spark, base_companies, out)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_batch(spark, df, epoch, companies, out, as_of))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def synced_companies(
    spark: SparkSession, out: str, base_companies: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The companies after every synced change: the base table merged with all stored winners."""
    winners = stored_winners(spark, out)
    if winners is None:
        return base_companies
    merged, _ = prospects.merge_device_changes(base_companies, winners, as_of)
    return merged


def sync_result(spark: SparkSession, out: str, base_companies: DataFrame) -> DataFrame:
    """The synced values per prospect id after the stream, with the company each updates."""
    winners = stored_winners(spark, out)
    if winners is None:
        schema = "origen_local_id string, empresa_id string, nombre string, tipo string, email string, telefono string, web string, observaciones string, obras_estimadas int, estado string"
        return spark.createDataFrame([], schema)
    return prospects.device_merge_report(winners, base_companies)
