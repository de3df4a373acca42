"""Connected groups of linked ids, within a task and across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.llm.tables import saved


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left[i]`` and ``right[i]``; a label is the smallest index of its group."""
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels = up
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Groups of ids that links (``a``, ``b``) connect, directly or not.

    Returns ``id`` and ``component``, the smallest id of the group, for every id but
    the smallest of each group. Links are rewired in rounds: first each one's lower
    end to that end's smallest neighbour, then all neighbours of an id to the smallest
    one, until every link points at its group's smallest id. The number of rounds grows
    with the logarithm of the ids; no group ever has to fit in one task.
    """

    def tidy(df: DataFrame, name: str) -> DataFrame:
        return saved(df.where("hi <> lo").distinct(), name)

    def smallest(df: DataFrame) -> DataFrame:
        return saved(df.groupBy(F.col("hi").alias("of")).agg(F.min("lo").alias("least")), "least-neighbour")

    def mark(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first())

    stars = tidy(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")), "links")
    before, now = None, mark(stars)
    while now != before:
        up = stars.join(smallest(stars), F.col("lo") == F.col("of"), "left").select("hi", F.coalesce("least", "lo").alias("lo"))
        up = tidy(up, "links")
        near = up.join(smallest(up), F.col("hi") == F.col("of"))
        pairs = F.array(F.struct(F.col("hi").alias("x"), "least"), F.struct(F.col("lo").alias("x"), "least"))
        stars = tidy(near.select(F.inline(pairs)).select(F.col("x").alias("hi"), F.col("least").alias("lo")), "links")
        before, now = now, mark(stars)
    return stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
