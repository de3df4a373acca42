"""Delete repeated runs of lines from a corpus, keeping the first copy of each.

Every document is a sequence of line ids; blank lines don't count. A suffix array
over these sequences, built by prefix doubling, ranks the runs of 1, 2, 4, ... lines
that start at each line: the rank of a run twice as long follows from the ranks of
its halves. Suffixes that share their first lines form an interval of ranks, whose
members are the copies of one run. Two overlapping runs of a power of two name a run
of any length between, so an interval is found for each run without sorting again.

A run counts if it has at least ``min_words`` words. For every line the shortest such
run that starts there and the shortest that ends there are looked up: these cover
exactly the lines of all longer, maximal repeated runs. A run with an earlier copy
(in order of doc_id, then line) is deleted.

Only lines that occur twice take part, and each round drops runs that occur once, so
the rounds work on ever fewer rows; they end with the longest run that is looked up,
which has at most ``min_words`` lines.

Defined results for odd rows: null and blank texts stay as they are; rows equal in
doc_id and text count as one document and come out alike; a null doc_id comes last.
Lines are compared without outer blanks, by two 64-bit hashes, and documents are told
apart by a hash of 128 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import WORD, read_table, saved

MIN_WORDS = 50
#: Ranks are counted in slices of the order, so that no one key's rows meet in one task.
SLICES = 4096


def document_key() -> Column:
    """128 bits that name a document, from two hashes, which need no copy of the text."""
    hashes = [F.xxhash64("doc_id", "text"), F.xxhash64(F.lit(1), "doc_id", "text")]
    return F.unhex(F.concat(*[F.lpad(F.hex(h), 16, "0") for h in hashes]))


def counted_before(df: DataFrame, group: list[str], order: str, slice_: Column) -> DataFrame:
    """Add ``before``: the sum of ``n`` over the group's rows that come earlier in the order.

    ``slice_`` cuts the order into parts, which are summed on their own first.
    """
    sliced = saved(df.withColumn("slice", slice_), "run-slices")
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*group, "slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sliced.groupBy(*group, "slice")
        .agg(F.sum("n").alias("total"))
        .select(*group, "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    )
    return (
        sliced.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0)))
        .join(starts, [*group, "slice"])
        .withColumn("before", F.col("start") + F.col("inside"))
        .drop("slice", "start", "inside")
    )


def corpus_lines(docs: DataFrame) -> DataFrame:
    """One row for each line with words: document, line number, words, and two hashes that name the line."""
    return (
        docs.where("text is not null")
        .select("doc_id", document_key().alias("key"), "text")  # on its own, as it is once for each text and not for each line
        .select("doc_id", "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        .select("doc_id", "key", "line_no", F.trim("line").alias("line"))
        .select("doc_id", "key", "line_no", F.regexp_count("line", F.lit(WORD)).alias("words"), "line")
        .where("words > 0")
        .select("doc_id", "key", "line_no", "words", F.xxhash64("line").alias("id"), F.xxhash64(F.lit(1), "line").alias("id2"))
    )


def repeated_stretches(lines: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, where enough of them follow each other.

    Adds the ``rank`` of the line, its place ``at`` in the document, and the lengths
    of the shortest runs of ``min_words`` words that start (``ahead``) and end (``back``) there.
    """
    ids = lines.groupBy("id", "id2").agg(F.count("*").alias("n")).where("n > 1").withColumn("all", F.lit(0))
    slice_ = F.shiftright("id", 52)
    ranks = saved(counted_before(ids, ["all"], "id", slice_).select("id", "id2", F.col("before").alias("rank")), "line-ranks")
    in_order = Window.partitionBy("key").orderBy("line_no")
    # rows of a repeated document share their places, so that these have no gaps
    numbered = lines.withColumn("at", F.dense_rank().over(in_order)).join(ranks, ["id", "id2"]).dropDuplicates(["key", "line_no"])
    stretch = Window.partitionBy("key", "stretch")
    upto = stretch.orderBy("at")
    placed = (
        numbered.withColumn("stretch", F.col("at") - F.row_number().over(Window.partitionBy("key").orderBy("at")))
        .withColumn("stretch_words", F.sum("words").over(stretch))
        .where(F.col("stretch_words") >= min_words)
        .withColumn("end", F.sum("words").over(upto))
        .withColumn("begin", F.col("end") - F.col("words"))
        .withColumn("rest", -F.col("begin"))
        .withColumn("last", F.max("at").over(stretch))
        .withColumn("first", F.min("at").over(stretch))
    )
    # from the stretch's end backwards, as Spark reads a frame that only grows just once
    after = F.min("at").over(stretch.orderBy("rest").rangeBetween(Window.unboundedPreceding, -min_words))
    ahead = F.coalesce(after, F.when(F.col("stretch_words") - F.col("begin") >= min_words, F.col("last") + 1)) - F.col("at")
    until = F.max("at").over(stretch.orderBy("end").rangeBetween(Window.unboundedPreceding, -min_words))
    back = F.col("at") + 1 - F.coalesce(until + 1, F.when(F.col("end") >= min_words, F.col("first")))
    return placed.select("doc_id", "key", "line_no", "at", "rank", ahead.alias("ahead"), back.alias("back"))


def double_ranks(runs: DataFrame, length: int, total: int) -> DataFrame:
    """From ranked runs of ``length`` lines to those of twice as many; runs that occur once are left out."""
    ahead = Window.partitionBy("key").orderBy("at").rangeBetween(length, length)
    halves = saved(runs.withColumn("next", F.max("rank").over(ahead)).where("next is not null"), "run-halves")
    pairs = halves.groupBy("rank", "next").agg(F.count("*").alias("n")).where("n > 1")
    slice_ = F.floor(F.col("next") / max(1, total // SLICES))
    ranked = counted_before(pairs, ["rank"], "next", slice_)
    ranks = saved(ranked.select("rank", "next", (F.col("rank") + F.col("before")).alias("longer")), "run-ranks")
    return saved(halves.join(ranks, ["rank", "next"]).select("key", "at", F.col("longer").alias("rank")), "runs")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to delete: ``key`` of the document and ``line_no``."""
    lines = saved(corpus_lines(docs), "lines")
    places = saved(repeated_stretches(lines, min_words), "repeated-lines")
    wanted = places.select("doc_id", "key", F.col("at").alias("start"), F.col("ahead").alias("length")).unionByName(
        places.select("doc_id", "key", (F.col("at") + 1 - F.col("back")).alias("start"), F.col("back").alias("length"))
    )
    wanted = saved(wanted.where("length is not null").distinct(), "wanted-runs")
    total, longest = places.agg(F.count("*"), F.coalesce(F.greatest(F.max("ahead"), F.max("back")), F.lit(0))).first()
    runs, length, named = places.select("key", "at", "rank"), 1, None
    while True:
        here = wanted.where((F.col("length") >= length) & (F.col("length") < 2 * length))
        tails = runs.select("key", F.col("at").alias("tail"), F.col("rank").alias("tail_rank"))
        found = (
            here.join(runs.withColumnRenamed("at", "start"), ["key", "start"])
            .withColumn("tail", F.col("start") + F.col("length") - length)
            .join(tails, ["key", "tail"])
            .select("doc_id", "key", "start", "length", "rank", "tail_rank")
        )
        named = found if named is None else named.unionByName(found)
        length *= 2
        if length > longest:
            break
        runs = double_ranks(runs, length // 2, total)
    named = saved(named, "named-runs")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "start")
    run = ["length", "rank", "tail_rank"]
    firsts = saved(named.groupBy(*run).agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "first-runs")
    later = named.join(firsts, run).where(~place.eqNullSafe(F.col("first")))
    gone = later.select("key", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at")).distinct()
    return gone.join(places, ["key", "at"]).select("key", "line_no")


def lines_left(text: Column, gone: Column) -> Column:
    """The text without the lines whose numbers ``gone`` lists, in order; what lies between two of them is copied at once."""
    lines = F.split(text, "\n")
    whole = F.struct(lines.alias("lines"), F.concat(F.array(F.lit(-1)), gone, F.array(F.size(lines))).alias("cuts"))

    def left(row: Column) -> Column:
        def between(i: Column) -> Column:
            before, after = F.get(row["cuts"], i - 1), F.get(row["cuts"], i)
            return F.slice(row["lines"], before + 2, after - before - 1)

        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(1), F.size(row["cuts"]) - 1), between)), "\n")

    # as an array of one, so that the text is split once and not for every stretch
    return F.get(F.transform(F.array(whole), left), F.lit(0))


def without_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents with later copies of repeated runs deleted from ``text``.

    Adds ``lines_removed`` (in place of a column of that name). A document that was a copy as a whole keeps its row, with an empty text.
    """
    gone = saved(
        repeated_lines(docs, min_words).groupBy("key").agg(F.sort_array(F.collect_list("line_no")).alias("gone")).withColumnRenamed("key", "gone_key"),
        "deleted-lines",
    )
    # texts move by shuffle at every size: a small list of deletions would be broadcast, a large one not
    rows = docs.select(document_key().alias("doc_key"), F.struct(*docs.columns).alias("row"))
    kept_text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(lines_left(F.col("row.text"), F.col("gone"))).alias("text")
    return rows.join(gone.hint("merge"), F.col("doc_key") == F.col("gone_key"), "left").select(
        *[kept_text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "lines_removed"],
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed"),
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the later copies of repeated runs of lines."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return without_repeated_runs(docs).select("doc_id", "lines_removed", "text")
