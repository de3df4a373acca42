"""Format reply trees as chat transcripts with a loss mask, and read them back.

Messages point at the message they reply to. Every leaf ends a branch; self-joins over
ancestors 1, 2, 4, ... replies up list each branch from root to leaf in a number of
rounds that grows with the logarithm of its length. The branches of a conversation are
ranked by the mean score of their messages, and each chosen one becomes a transcript.

A turn is written as ``<|im_start|>role``, a new line, the text and ``<|im_end|>``. In
roles and texts a backslash goes between ``<`` and ``|``, one more if there are some
already, so nothing in them reads as a control string and the originals can be restored.
The loss mask covers the texts of the assistant's turns.

Defined results for odd rows: a null role or text is empty; turns come in order of
``turn``, null last, ties by role and text; repeated rows are turns of their own; rows
without conv_id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cantera.llm.tables import saved

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
BRANCHES = 1


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Roles end with their line, so new lines in them are written as \\n."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[int], list[int]]:
    """The transcript, and the starts and ends of the assistant's texts in it."""
    parts, starts, ends, at = [], [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape_role(role)}\n", escape(text)
        if role == ASSISTANT:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), starts, ends


def read_turns(transcript: str) -> list[tuple[str, str]]:
    """Roles and texts of a transcript."""
    turns = []
    for part in transcript.split(START)[1:]:
        role, _, text = part.removesuffix(f"{END}\n").partition("\n")
        turns.append((unescape_role(role), unescape(text)))
    return turns


def reply_chain(rows: DataFrame) -> DataFrame:
    """Messages of conversations stored as rows of conv_id, turn, role and text: each replies to the one before."""
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return rows.withColumn("message", F.row_number().over(in_order).cast("long")).select(
        "conv_id", "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def branches(messages: DataFrame) -> DataFrame:
    """Each branch's messages: conv_id, ``leaf``, ``message`` and how many replies it is ``above`` the leaf."""
    links = saved(messages.select("conv_id", "message", "parent"), "reply-links")
    parents = links.where("parent is not null").select("conv_id", F.col("parent").alias("message")).distinct()
    leaves = links.join(parents, _same_message(links, parents), "left_anti")
    found = saved(leaves.select("conv_id", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("above")), "branches")
    jumps, step, grown = links.where("parent is not null"), 1, True
    while grown:
        up = jumps.select(F.col("conv_id").alias("conv"), F.col("message").alias("from"), F.col("parent").alias("to"))
        reached = found.join(up, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("message") == F.col("from")))
        higher = reached.select("conv_id", "leaf", F.col("to").alias("message"), (F.col("above") + step).alias("above"))
        further = jumps.join(up, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("parent") == F.col("from")))
        found = saved(found.unionByName(higher), "branches")
        jumps = saved(further.select("conv_id", "message", F.col("to").alias("parent")), "reply-jumps")
        step, grown = 2 * step, not jumps.isEmpty()
    return found


def _same_message(a: DataFrame, b: DataFrame):
    return a["conv_id"].eqNullSafe(b["conv_id"]) & (a["message"] == b["message"])


def format_conversations(messages: DataFrame, keep: int = BRANCHES) -> DataFrame:
    """Transcripts of the best branches: conv_id, leaf, ``transcript`` and the mask's ``starts`` and ``ends``.

    ``messages`` has conv_id, message, parent (null for a root), role, text and score.
    """
    paths = branches(messages)
    turns = saved(
        paths.join(messages.select(F.col("conv_id").alias("conv"), F.col("message").alias("own"), "role", "text", "score"),
                   F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("message") == F.col("own"))).drop("conv", "own"),
        "branch-turns",
    )
    best = Window.partitionBy("conv_id").orderBy(F.desc("mean_score"), "leaf")
    chosen = (
        turns.groupBy("conv_id", "leaf").agg(
            F.avg("score").alias("mean_score"),
            F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("place"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"),
        )
        .withColumn("choice", F.row_number().over(best)).where(F.col("choice") <= keep)
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(2).to_pylist()]
            text, starts, ends = (list(x) for x in zip(*rows, strict=True)) if rows else ([], [], [])
            spans = [pa.array(x, pa.list_(pa.int64())) for x in (starts, ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(text, pa.string()), *spans], ["conv_id", "leaf", "transcript", "starts", "ends"])

    return chosen.select(F.col("conv_id").cast("long"), "leaf", "turns").mapInArrow(
        write, "conv_id long, leaf long, transcript string, starts array<long>, ends array<long>"
    )


def transcript_digests(transcripts: DataFrame) -> DataFrame:
    """What the transcripts say when read back: number and digest of turns, and of the text under the mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        for batch in batches:
            columns: list[list] = [[] for _ in names]
            for row in batch.to_pylist():
                turns = read_turns(row["transcript"])
                learnt = "".join(unescape(row["transcript"][a:b]) for a, b in zip(row["starts"], row["ends"], strict=True))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                values = (row["conv_id"], len(turns), _digest(said), len(learnt), _digest(learnt), len(row["transcript"]))
                for column, value in zip(columns, values, strict=True):
                    column.append(value)
            kinds = [pa.string() if "sha256" in n else pa.int64() for n in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return transcripts.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations stored as rows by turn, and digest what the transcripts hold."""
    return transcript_digests(format_conversations(reply_chain(rows)))
