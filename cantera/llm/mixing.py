"""Mix the sources of a corpus to target weights by entropy balancing.

Each source gets a target number of words. The rates at which documents enter
the mix solve a convex problem: stay as close as possible, in relative entropy,
to the documents' base rates, while every source's expected words meet its
target and no rate exceeds the cap. The dual has one multiplier ("tilt") for
each source, found by Newton steps that Spark evaluates over all documents,
pre-aggregated by source and size. Rates then become whole copies by systematic
rounding along the documents ordered by size, so a source misses its target by
less than its largest document.

Base rates rise with a document's size and level off: scraps of a few words are
the last to be repeated and the first to be left out.

Defined results for odd rows: a null text has no words; null is a source of its
own and comes last; repeated rows count as rows of their own; a source without
words has target 0. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cantera.llm.tables import read_table, saved, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
CAP = 2
#: Words at which a document's base rate reaches one half.
HALF_RATE_WORDS = 25
NEWTON_STEPS = 6
#: Rates are summed as whole multiples of 1 / RATE_UNIT, so that sums do not depend on their order.
RATE_UNIT = 1 << 20
OFFSETS = 16


def source_targets(
    sources: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, cap: float = CAP
) -> DataFrame:
    """Add ``source_no`` and ``target`` to a table with one row for each source.

    The sources in code-point order, null last, take the weights in turn and
    share ``share`` times all words by weight. No target exceeds ``cap`` times
    its source's words; what is above goes to the other sources by weight.

    A source is full if the level that the others would reach lifts it above its
    limit, so the full ones come first when ordered by limit over weight.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    turns = F.array(*[F.lit(float(w)) for w in weights])

    def rest(total: Column, part: Column, window) -> Column:
        return total - F.coalesce(F.sum(part).over(window), F.lit(0.0))

    numbered = sources.withColumn(
        "source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ).select(
        "*",
        F.get(turns, F.col("source_no") % len(weights)).alias("weight"),
        (F.col("source_size") * float(cap)).alias("limit"),
        (F.sum("source_size").over(everything) * float(share)).alias("budget"),
    )
    levelled = numbered.withColumn("weights", F.sum("weight").over(everything)).withColumn(
        "full",
        rest(F.col("budget"), F.col("limit"), before) * F.col("weight")
        >= F.col("limit") * rest(F.col("weights"), F.col("weight"), before),
    )
    spare = rest(F.col("budget"), F.when(F.col("full"), F.col("limit")), everything)
    open_weight = rest(F.col("weights"), F.when(F.col("full"), F.col("weight")), everything)
    return levelled.withColumn(
        "target", F.when(F.col("full"), F.col("limit")).otherwise(spare * F.col("weight") / open_weight)
    ).select("source", "source_no", "source_size", "target", "full")


def document_rate(size: Column, tilt: Column, full: Column, cap: float) -> Column:
    """The rate of a document: its base rate's odds against the cap, tilted exponentially."""
    base = (size + 1) / (size + 1 + HALF_RATE_WORDS)
    return F.when(full, F.lit(float(cap))).otherwise(cap / (1 + F.exp(-tilt) * (cap - base) / base))


def solve_tilts(cells: DataFrame, targets: DataFrame, cap: float = CAP, steps: int = NEWTON_STEPS) -> DataFrame:
    """Solve the dual: add each source's ``tilt`` to the targets.

    ``cells`` counts documents (``n``) by source and size. Every step sums the
    expected words and their derivative over the cells. The step is taken on the
    log odds of the expected words against their limit, where the dual's gradient
    is almost a straight line; a handful of steps reach machine precision.
    """
    state = targets.withColumn("tilt", F.lit(0.0))
    kept = [F.first(c).alias(c) for c in ("source", "source_size", "target", "full", "tilt")]
    for _ in range(steps):
        words = F.col("n") * F.col("size")
        rate = document_rate(F.col("size"), F.col("tilt"), F.col("full"), cap)
        sums = (
            cells.join(state, "source_no")
            .groupBy("source_no")
            .agg(*kept, F.sum(words * rate).alias("expected"), F.sum(words * rate * (1 - rate / cap)).alias("slope"))
        )
        limit, expected = F.col("source_size") * cap, F.col("expected")
        gap = F.log(F.col("target") / (limit - F.col("target"))) - F.log(expected / (limit - expected))
        step = gap * expected * (limit - expected) / (F.col("slope") * limit)
        state = sums.withColumn(
            "tilt", F.when(F.col("full") | (F.col("source_size") == 0), 0.0).otherwise(F.col("tilt") + step)
        ).drop("expected", "slope")
    return state


def round_to_copies(rated: DataFrame, targets: DataFrame) -> DataFrame:
    """Turn ``rate`` (in RATE_UNIT) into whole ``copies`` by systematic rounding.

    Rates are summed along each source's documents in order of size; a document
    gets a copy wherever the sum passes a mark, one unit apart. Of OFFSETS places
    for the first mark each source takes the one that comes nearest to its target.
    The sums run within ranges of rows, dealt out so that a large source spans many
    tasks, and start from the totals of the ranges before.
    """
    ranges = saved(
        rated.repartitionByRange("source_no", "size", "doc_id").withColumn("part", F.spark_partition_id()), "mix-ranges"
    )
    earlier = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.groupBy("source_no", "part")
        .agg(F.sum("rate").alias("total"))
        .select("source_no", "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("source_no", "part").orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    summed = saved(
        ranges.withColumn("run", F.sum("rate").over(within))
        .join(starts, ["source_no", "part"])
        .select("doc_id", "source_no", "size", "rate", (F.col("start") + F.col("run")).alias("upto")),
        "mix-sums",
    )

    def copies(offset: Column) -> Column:
        upto = F.col("upto") + offset * (RATE_UNIT // OFFSETS)
        return F.floor(upto / RATE_UNIT) - F.floor((upto - F.col("rate")) / RATE_UNIT)

    taken = summed.groupBy("source_no").agg(*[F.sum(F.col("size") * copies(F.lit(k))).alias(f"taken_{k}") for k in range(OFFSETS)])
    misses = [F.struct(F.abs(F.col(f"taken_{k}") - F.col("target")).alias("miss"), F.lit(k).alias("offset")) for k in range(OFFSETS)]
    best = taken.join(targets, "source_no").select("source_no", F.least(*misses)["offset"].alias("offset"))
    return summed.join(best, "source_no").select("doc_id", "source_no", "size", copies(F.col("offset")).cast("long").alias("copies"))


def mix_plan(
    docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, cap: int = CAP
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has doc_id, text and source. Returns doc_id, source, size, source_size,
    target (of the source) and copies, one row for each row of ``docs``.
    """
    sizes = saved(docs.select("doc_id", "source", word_count("text").alias("size")), "mix-sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = saved(source_targets(sources, weights, share, cap), "mix-targets")
    numbers = targets.select(F.col("source").alias("source_name"), "source_no")
    sized = sizes.join(numbers, F.col("source").eqNullSafe(F.col("source_name"))).drop("source_name")
    cells = saved(sized.groupBy("source_no", "size").agg(F.count("*").alias("n")), "mix-cells")
    solved = saved(solve_tilts(cells, targets, cap), "mix-tilts")
    rate = document_rate(F.col("size"), F.col("tilt"), F.col("full"), cap)
    rated = sized.join(solved.drop("source", "source_size", "target"), "source_no").select(
        "doc_id", "source_no", "size", F.least(F.round(rate * RATE_UNIT), F.lit(cap * RATE_UNIT)).cast("long").alias("rate")
    )
    return round_to_copies(rated, targets).join(targets.drop("full"), "source_no").drop("source_no")


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The mixed corpus: every document as often as the plan takes it, with its own columns.

    Rows that share a doc_id are told apart by their order of source and size.
    """
    turn = F.row_number().over(Window.partitionBy("doc_id").orderBy("source", "size"))
    row = F.struct(*docs.columns)  # kept whole, so that its columns may have any names
    copies = plan.select("doc_id", "source", "size", "copies").select(
        F.col("doc_id").alias("planned_id"), turn.alias("planned_turn"), "copies"
    )
    return (
        docs.select("doc_id", "source", word_count("text").alias("size"), row.alias("row"))
        .withColumn("turn", turn)
        .join(copies, F.col("doc_id").eqNullSafe(F.col("planned_id")) & (F.col("turn") == F.col("planned_turn")))
        .where("copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
        .select("row.*")
    )


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to the source weights; ``taken`` counts the words taken, repeats included."""
    return mix_plan(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )
