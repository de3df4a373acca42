"""Prepare a corpus for training: from raw documents to token ids.

Every stage takes (spark, docs, folder of tables) and returns the documents it keeps or
changes, with the columns of ``documents``; the last returns what encoding gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.line_runs import without_repeated_runs
from cantera.llm.mixing import apply_mix, mix_plan
from cantera.llm.simhash import without_near_duplicates
from cantera.llm.tables import read_table, saved
from cantera.llm.toxicity import without_toxic
from cantera.llm.word_lexicon import token_digests


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that score as toxic; the labels beside the documents train the scorer."""
    return without_toxic(docs, read_table(spark, folder, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of repeated runs of lines, and documents of which nothing is left."""
    cut = without_repeated_runs(docs)
    changed = F.col("lines_removed") > 0
    return (
        cut.where(~changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
        .select(*docs.columns)
    )


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each document as often as the mix to the sources' weights asks for."""
    return apply_mix(docs, mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the mix and decode it again: tokens and digests of every document."""
    return token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again by the next."""
    docs = read_table(spark, folder, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = stage(spark, docs, folder)
        if number < len(STAGES):
            docs = saved(docs, name)
    return docs
