"""File inputs: official gazetteer CSV files and device backup JSON files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_gazetteer_csv(spark: SparkSession, path: str) -> DataFrame:
    """A header CSV file (or folder) as text columns.

    Doubled quotes are honoured, blank lines are skipped, a byte-order mark
    and surrounding spaces are dropped from headers and cells, and missing
    trailing cells read as ''. Nothing is inferred: every column is text.
    """
    raw = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    renamed = raw.toDF(*[c.replace("\ufeff", "").strip() for c in raw.columns])
    cells = [F.coalesce(F.trim(F.col(c)), F.lit("")).alias(c) for c in renamed.columns]
    filled = renamed.select(*cells)
    non_blank = F.lit(False)
    for c in filled.columns:
        non_blank = non_blank | (F.col(c) != "")
    return filled.where(non_blank)


HISTORY_ENTRY = T.StructType(
    [T.StructField("tipo", T.StringType()), T.StructField("texto", T.StringType()), T.StructField("iso", T.StringType())]
)

PROSPECT = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in ("id", "empresa", "nombre", "rol", "mail", "tel", "web", "zona", "obras", "dolor", "estado", "altaIso")
    ]
    + [T.StructField("historial", T.ArrayType(HISTORY_ENTRY))]
)

BACKUP_ENVELOPE = T.StructType(
    [
        T.StructField("format", T.StringType()),
        T.StructField("data", T.StructType([T.StructField("prospectos", T.ArrayType(PROSPECT))])),
        T.StructField("formato", T.StringType()),
        T.StructField("prospectos", T.ArrayType(PROSPECT)),
    ]
)


def read_prospect_backup(
    spark: SparkSession, path: str, tags: Sequence[str] = ("commercial-backup", "base")
) -> DataFrame:
    """Read device backup files into one row per prospect.

    Each file is one JSON document in one of two envelopes: ``format`` equal
    to ``tags[0]`` with the list at ``data.prospectos``, or ``formato`` equal
    to ``tags[1]`` with the list at ``prospectos``. A missing list is empty;
    any other envelope fails the job with an error naming the file. A
    multi-line JSON document is read by one task, so a large backup should be
    split into many files. Returns archivo, pos and the prospect fields
    (``altaIso`` as ``alta_iso``).
    """
    docs = spark.read.schema(BACKUP_ENVELOPE).option("multiLine", True).json(path).withColumn(
        "archivo", F.input_file_name()
    )
    empty = F.array().cast(T.ArrayType(PROSPECT))
    cards = (
        F.when((F.col("format") == tags[0]) & F.col("data").isNotNull(), F.coalesce(F.col("data.prospectos"), empty))
        .when(F.col("formato") == tags[1], F.coalesce(F.col("prospectos"), empty))
        .otherwise(F.raise_error(F.concat(F.lit("unrecognised backup format: "), F.col("archivo"))).cast(T.ArrayType(PROSPECT)))
    )
    exploded = docs.select("archivo", F.posexplode(cards).alias("pos", "p"))
    return exploded.select("archivo", F.col("pos").cast("int").alias("pos"), "p.*").withColumnRenamed("altaIso", "alta_iso")
