"""Writing snapshots and append-only logs.

Parquet files cannot be updated in place, so every change produces a new
snapshot written to a new folder, never over the one being read. Logs are
append-only: each batch owns the folder ``batch_id=<id>`` under the log,
partitioned by day inside it. A batch that committed leaves a marker under
``_batches/`` (a folder Parquet readers skip), and replaying it writes nothing;
a batch that failed before its marker is rewritten over its own folder only, so
in either case a replay adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

LOG_PARTITIONS = [StructField("batch_id", StringType()), StructField("dia", DateType())]


def write_snapshot(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet snapshot at ``path`` and return a scan of it.

    The returned DataFrame reads the written files, so later steps start from
    durable data instead of recomputing the lineage.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    # with the known schema, so that a snapshot without rows (and so without files) reads back too
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _batch_marker(path: str, batch_id: str) -> str:
    return f"{path.rstrip('/')}/_batches/{batch_id}"


def batch_committed(spark: SparkSession, path: str, batch_id: str) -> bool:
    """Whether batch ``batch_id`` of the log at ``path`` has committed."""
    try:
        spark.read.text(_batch_marker(path, batch_id)).limit(1).collect()
    except AnalysisException:
        return False
    return True


def append_log(df: DataFrame, path: str, batch_id: str, day: Column) -> bool:
    """Append a batch of log rows to the log at ``path``, partitioned by batch and ``dia``.

    A batch id that already committed is skipped: the log is left as it is
    and False is returned. Otherwise the rows overwrite the batch's own
    folder (a retry after a failed attempt leaves no partial rows; other
    batches are never touched), one file per day after a rebalance on the
    day, then the batch's marker is written and True is returned. A batch id
    names its rows: a replay with other rows under the same id is still
    skipped.
    """
    spark = df.sparkSession
    if batch_committed(spark, path, batch_id):
        return False
    (
        df.withColumn("dia", day)
        .hint("rebalance", "dia")
        .write.mode("overwrite")
        .partitionBy("dia")
        .parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    )
    spark.createDataFrame([(batch_id,)], "value string").coalesce(1).write.mode("overwrite").text(
        _batch_marker(path, batch_id)
    )
    return True


def read_log(spark: SparkSession, path: str, rows: StructType) -> DataFrame:
    """The whole log, with its ``batch_id`` and ``dia`` partition columns.

    ``rows`` is the schema of the appended rows: a log of empty batches has no file to tell it.
    """
    return spark.read.schema(StructType([*rows, *LOG_PARTITIONS])).parquet(path)
