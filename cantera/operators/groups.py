"""Records that belong together because they share an identifier, directly or through others.

Connecting identifiers instead of records keeps the work small: a firm with thousands of
copies has a handful of distinct identifiers, and only pairs of identifiers that some
record carries together are linked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.session import new_output_dir
from cantera.sources.sinks import write_snapshot


def _stars(links: DataFrame) -> bool:
    """Whether every value has one lower link at most, to a value that has none itself."""
    ends = links.select(F.inline(F.array(F.struct(F.col("value").alias("v"), F.lit(1).alias("up")), F.struct(F.col("lower").alias("v"), F.lit(0).alias("up")))))
    return ends.groupBy("v").agg(F.sum("up").alias("ups"), F.min("up").alias("low")).where("ups > 1 or (ups = 1 and low = 0)").isEmpty()


def _written(df: DataFrame) -> DataFrame:
    """Write the rows and read them back.

    Spark then knows their real size. A checkpoint keeps the size estimated for the joins
    behind it, and over many rounds these multiply to numbers that fill the driver's memory.
    """
    return write_snapshot(df, new_output_dir(df.sparkSession, "groups"))


def _tidy(links: DataFrame) -> DataFrame:
    return _written(links.where("value <> lower").distinct())


def connected_groups(pairs: DataFrame) -> DataFrame:
    """Groups of the values that ``pairs`` (a, b) connect.

    Returns ``value`` and ``lower``, the least value of its group, for every value but the
    least of each group. In each round the links of a value move to the least value it is
    linked with, first from above, then from below, until every group is a star around its
    least value. The number of rounds grows with the logarithm of the longest chain, and
    no group has to fit in one task.
    """
    links = _tidy(pairs.select(F.greatest("a", "b").alias("value"), F.least("a", "b").alias("lower")))
    while not _stars(links):
        least = links.groupBy(F.col("value").alias("of")).agg(F.min("lower").alias("least"))
        links = _tidy(links.join(least, F.col("lower").eqNullSafe(F.col("of")), "left").select("value", F.coalesce("least", "lower").alias("lower")))
        least = _written(links.groupBy(F.col("value").alias("of")).agg(F.min("lower").alias("least")))
        moved = links.join(least, F.col("value").eqNullSafe(F.col("of"))).select(F.col("lower").alias("value"), F.col("least").alias("lower"))
        links = _tidy(moved.unionByName(least.select(F.col("of").alias("value"), F.col("least").alias("lower"))))
    return links


def group_records(records: DataFrame, more: DataFrame | None = None) -> DataFrame:
    """Add ``grupo`` to records with ``id`` and ``claves``, the array of their identifiers.

    Records with a common group share an identifier, directly or through others; ``more``
    holds further pairs (a, b) of identifiers that belong together. Identifiers must say
    their own kind, so that a tax id never equals a domain. A record without any is a group of its own.
    """
    first = F.get("claves", F.lit(0))
    pairs = records.where(F.size("claves") > 1).select(first.alias("a"), F.explode(F.slice("claves", 2, F.size("claves") - 1)).alias("b")).distinct()
    groups = connected_groups(pairs if more is None else pairs.unionByName(more))
    # null-safe, so that Spark may split a frequent identifier's rows among tasks
    joined = records.withColumn("_first", F.coalesce(first, F.concat(F.lit("\0"), "id"))).join(groups, F.col("_first").eqNullSafe(F.col("value")), "left")
    return joined.withColumn("grupo", F.coalesce("lower", "_first")).drop("_first", "value", "lower")
