"""Count the tokens of texts without a tokenizer's object for each token.

Texts are split into pre-tokens, and the distinct ones that a task has not met yet
are merged together as ragged arrays (``Vocabulary.merge``); a text's count is the sum
over its pre-tokens. Counts are exactly those of the vocabulary's own library.

Defined results for odd rows: a null text is empty and has no tokens; repeated rows
are counted each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.byte_bpe import Vocabulary, default_vocabulary
from cantera.llm.tables import read_table

MAX_TOKENS = 512
#: Texts that are split together, and pre-tokens that a task remembers before it starts anew.
BATCH_TEXTS = 250
REMEMBERED = 300_000


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``n_tokens`` to each row's doc_id and ``n_bytes``."""
    known = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary or default_vocabulary()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, counts = known.value, {}
        for batch in batches:
            for at in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = [t or "" for t in part.column(1).to_pylist()]
                split = [vocab.pre_tokens(t) for t in texts]
                if len(counts) > REMEMBERED:
                    counts = {}
                if not counts:
                    counts = dict.fromkeys(vocab.special, 1)
                new = list(set().union(*split).difference(counts))
                counts.update(zip(new, vocab.merge([t.encode() for t in new])[1].tolist(), strict=True))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array([sum(map(counts.__getitem__, s)) for s in split], pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of MAX_TOKENS."""
    counts = count_tokens(read_table(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)
