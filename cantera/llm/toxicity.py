"""Score texts for toxicity with weak supervision.

Many weak voters look at a text: a small lexicon of insults, and word beginnings that
stand out in rows labelled toxic (whole words included), which carry over to inflected
and compound words. A generative label model estimates how often each voter speaks up
in either class and which voters repeat each other, and turns the votes into a
probability for each training row. A linear classifier over the voters is trained on
these probabilities and scores every text as a whole.

Training uses at most MAX_LABELLED labelled rows, chosen by a hash of their id; a third
of all ids is held out and never trained on. Everything else covers all rows. Spark
counts the patterns and casts the votes; only these votes, as numbers, are fitted in
one place.

Defined results for odd rows: a null or empty text has no votes and gets the lowest
score; rows without a label, or with a label for no document, train nothing; without
both classes among the labels, only the lexicon counts.
"""

from __future__ import annotations

from collections.abc import Container, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.llm.tables import read_table, saved

MAX_LABELLED = 8_000
THRESHOLD = 0.7
#: Voters repeat each other if their votes correlate at least so much within a class.
CORRELATED = 0.3
REMEMBERED = 100_000
PUNCTUATION = ".,;:!?¡¿()[]{}<>\"'«»“”‘’*_~/\\|-–—…"
#: Lengths of word beginnings that can become voters; whole words end with a blank.
STARTS = range(4, 9)

# Common insults, as whole words.
INSULTS = """
asshole bastard bitch clown cretin disgusting dumb fool garbage idiot imbecile jerk loser moron
pathetic pig scum stupid trash ugly worthless abschaum arschloch depp dumm dummkopf idiotisch
trottel versager abruti connard crétin débile imbécile salaud sale estúpido imbécil basura cabrón
""".split()


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def patterns_of(word: str) -> list[str]:
    """The beginnings of a word that a voter may look for, and the word itself with a blank."""
    word = word.strip(PUNCTUATION)
    return [word[:n] for n in STARTS if len(word) >= n] + [word + " "]


def words_of(text: str | None) -> set[str]:
    return set((text or "").lower().split())


def votes_of(text: str | None, voters: Container[str], silent: set[str]) -> set[str]:
    """The voters that speak up; ``silent`` remembers words that no voter looks for."""
    votes: set[str] = set()
    for word in words_of(text).difference(silent):
        if found := [p for p in patterns_of(word) if p in voters]:
            votes.update(found)
        elif len(silent) < REMEMBERED:
            silent.add(word)
    return votes


@dataclass
class Scorer:
    """Weights of the voters' patterns; a text's score is the logistic of their sum."""

    weights: dict[str, float]
    bias: float

    def score(self, texts: pd.Series, silent: set[str]) -> list[float]:
        totals = [self.bias + sum(self.weights[v] for v in sorted(votes_of(t, self.weights, silent))) for t in texts]
        return [float(1 / (1 + np.exp(-np.clip(total, -30, 30)))) for total in totals]


def pattern_column(text: str) -> Column:
    """The distinct patterns of a text's words, as ``patterns_of`` gives them."""
    words = F.array_distinct(F.transform(F.split(F.lower(text), r"\s+"), lambda word: F.btrim(word, F.lit(PUNCTUATION))))
    starts = [F.transform(F.filter(words, lambda w: F.length(w) >= n), lambda w: F.substring(w, 1, n)) for n in STARTS]
    return F.array_distinct(F.concat(*starts, F.transform(words, lambda w: F.concat(w, F.lit(" ")))))


def choose_voters(rows: DataFrame, n1: int, n0: int) -> list[str]:
    """The lexicon, and patterns that occur in toxic rows far more often than chance allows.

    ``rows`` has text and toxic: ``n1`` toxic rows and ``n0`` others.
    """
    counts = rows.select("toxic", F.explode(pattern_column("text")).alias("pattern")).groupBy("pattern")
    found = saved(counts.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).where("a > 2"), "toxic-patterns")
    share = (F.col("a") + F.col("b")) / (n1 + n0)
    evidence = F.col("a") * F.log(F.col("a") / (n1 * share)) + F.col("b") * F.log(F.greatest("b", F.lit(1e-9)) / (n0 * share))
    marked = found.withColumn("gain", F.round(2 * evidence, 6)).where(
        (F.col("a") / n1 > 10 * (F.col("b") + 0.5) / n0) & (F.col("gain") > 2 * np.log(max(2, found.count())))
    )
    return sorted({w + " " for w in INSULTS} | {r.pattern for r in marked.select("pattern").collect()})


def vote_column(voters: list[str]) -> Column:
    """The numbers of the voters that speak up for each row's ``text``."""
    number = {p: i for i, p in enumerate(voters)}

    @F.pandas_udf("array<int>")
    def votes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        silent: set[str] = set()
        for texts in batches:
            yield pd.Series([sorted(number[v] for v in votes_of(t, number, silent)) for t in texts], dtype=object)

    return votes("text")


def posterior_labels(seen: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each row is toxic, by a two-class model of the votes fitted with EM.

    ``seen`` has a column of zeros and ones for each voter. The last one holds the given
    labels: one more voter with errors of its own, and the start. Voters whose votes are
    correlated within a class count for less: each one's evidence is divided by the sum of
    its correlations with the others.
    """
    toxic = seen[:, -1]
    belief = np.where(toxic == 1, 0.999, 0.001).astype(np.float32)
    repeats = np.ones(seen.shape[1], np.float32)
    for side in (0, 1):
        rows = seen[toxic == side]
        share = rows.mean(0)
        deviation = np.maximum(np.sqrt(share * (1 - share)), 1e-3)
        together = (rows.T @ rows / len(rows) - np.outer(share, share)) / np.outer(deviation, deviation)
        together[together < CORRELATED] = 0
        np.fill_diagonal(together, 1)
        repeats = np.maximum(repeats, together.sum(0))
    for _ in range(rounds):
        hit, miss = (np.clip((w @ seen + 0.05) / (w.sum() + 0.1), 1e-4, 1 - 1e-4) for w in (belief, 1 - belief))
        evidence = np.log(belief.mean() / (1 - belief.mean())) + np.log((1 - hit) / (1 - miss)) @ (1 / repeats)
        evidence = evidence + seen @ ((np.log(hit / miss) - np.log((1 - hit) / (1 - miss))) / repeats)
        belief = np.clip(1 / (1 + np.exp(-np.clip(evidence, -30, 30))), 1e-4, 1 - 1e-4)
    return belief


def fit_linear(x: np.ndarray, labels: np.ndarray, rounds: int = 500, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels, by accelerated gradient steps; weights are not negative.

    The last column of ``x`` is the constant.
    """
    labels = labels.astype(np.float32)
    step = np.float32(4 * len(x) / np.linalg.eigvalsh(x.T @ x)[-1])
    weight = np.zeros(x.shape[1], np.float32)
    ahead = weight
    for k in range(rounds):
        miss = 1 / (1 + np.exp(-(x @ ahead))) - labels
        new = ahead - step * (x.T @ miss / len(x) + np.float32(decay) * np.append(ahead[:-1], np.float32(0)))
        new[:-1] = np.maximum(new[:-1], 0)
        ahead, weight = new + np.float32(k / (k + 3)) * (new - weight), new
    return weight[:-1], float(weight[-1])


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Scorer:
    """Fit on labelled rows that are not held out: ``labels`` has doc_id and toxic."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    rows = saved(docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text"), "labelled-texts")
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Scorer({w + " ": 4.0 for w in INSULTS}, -3.0)
    voters = choose_voters(rows, sizes[1], sizes[0])
    cast = sorted((r.toxic, r.votes) for r in rows.select("toxic", vote_column(voters).alias("votes")).collect())
    seen = np.zeros((len(cast), len(voters) + 1), np.float32)
    for row, (label, speaking) in enumerate(cast):
        seen[row, speaking] = 1
        seen[row, -1] = label
    belief = posterior_labels(seen)
    seen[:, -1] = 1  # in place of the labels, as the matrix is large
    weights, bias = fit_linear(seen, belief)
    return Scorer({v: float(w) for v, w in zip(voters, weights, strict=True) if w > 0}, bias)


def score_column(scorer: Scorer) -> Column:
    """The score, from 0 to 1, of each row's ``text``; nothing else goes into it."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        silent: set[str] = set()
        for texts in batches:
            yield pd.Series(scorer.score(texts, silent), dtype=float)

    return score("text")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, trained on the labels of ``docs``."""
    return docs.where(score_column(train(docs, labels)) < threshold)


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; ``predicted`` is 1 from THRESHOLD on."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.withColumn("score", score_column(train(docs, read_table(spark, folder, "labels"))))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
