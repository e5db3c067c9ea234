"""Chat formatting: reply trees to training conversations.

Messages form trees: each one answers another, and several may answer the same one. Every path from a first message
to one without an answer is a possible conversation. Paths are enumerated by self-joins that double the distance
walked each round, so a long thread takes few rounds. The branches of a tree are ranked by the mean score of their
messages, and each chosen path is written as one conversation.

Formatted turns stay rows, in order, so no task has to hold a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pixlake.sources.tables import ensure_checkpoint_dir

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
#: A control string inside a text gets a backslash after its "<"; one that has backslashes there already gets one more.
_CONTROL = r"<(\\*)\|(im_start|im_end)\|>"
_ESCAPED = re.compile(r"<\\(\\*)\|(im_start|im_end)\|>")
_TURN = re.compile(re.escape(OPEN) + r"(.*?)\n(.*)" + re.escape(CLOSE) + "\n", re.DOTALL)


def replies_from_turns(conversations: DataFrame) -> DataFrame:
    """Reply trees of plain conversations (conv_id, turn, role, text): every turn answers the one before.

    Rows with equal turns follow each other in the order of role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.withColumn("id", F.row_number().over(order).cast("long")).select(
        F.col("conv_id").alias("tree"), "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text",
        F.lit(0.0).alias("score"),
    )


def root_to_leaf_paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, up, id``: the messages on each path, ``up`` steps above its leaf.

    ``messages`` has tree, id and parent, with ids unique in a tree. A message without a parent, or whose parent is
    missing, starts its paths. Raises ValueError if replies form a circle.
    """
    ensure_checkpoint_dir(messages.sparkSession)
    links = messages.select("tree", "id", "parent")
    present = links.select("tree", F.col("id").alias("parent"))
    jump = links.join(present, ["tree", "parent"], "left_semi").select("tree", "id", "parent").checkpoint()
    leaves = links.join(jump.select("tree", F.col("parent").alias("id")), ["tree", "id"], "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), F.lit(0).cast("long").alias("up"), "id").checkpoint()
    # `paths` has all ancestors nearer than `reach`, `jump` leads from a message to the one exactly that far above.
    reach, most = 1, jump.count()
    while not jump.isEmpty():
        if reach > most:
            raise ValueError("replies form a circle")
        further = paths.join(jump, ["tree", "id"]).select("tree", "leaf", F.col("up") + reach, "parent")
        paths = paths.union(further).checkpoint()
        above = jump.select("tree", F.col("id").alias("parent"), F.col("parent").alias("above"))
        jump = jump.join(above, ["tree", "parent"]).select("tree", "id", F.col("above").alias("parent")).checkpoint()
        reach *= 2
    return paths


def _escaped(text: str | Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _CONTROL, r"<$1\\|$2|>")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"<\1|\2|>", text)


def format_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``tree, leaf, position, formatted, loss_start, loss_end``: the turns of the best ``branches`` paths of each tree.

    ``messages`` has tree, id, parent, role, text and score; NULL role and text count as empty, a NULL score as 0. Roles
    hold no line break. Ties go to the longer path, then to the smaller leaf. The ``formatted`` strings of a path, joined
    by position, are the conversation; characters from loss_start to loss_end of a turn are trained on (assistants only).
    """
    turns = messages.select("tree", "id", F.coalesce("role", F.lit("")).alias("role"), "text", F.coalesce("score", F.lit(0.0)).alias("score"))
    paths = root_to_leaf_paths(messages)
    ranked = (
        paths.join(turns.select("tree", "id", "score"), ["tree", "id"]).groupBy("tree", "leaf")
        .agg(F.avg("score").alias("mean"), F.count("*").alias("length"))
        .withColumn("rank", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), F.desc("length"), "leaf")))
        .where(F.col("rank") <= branches)
    )
    head = F.concat(F.lit(OPEN), _escaped("role"), F.lit("\n"))
    start = F.when(F.col("role") == "assistant", F.length("head"))
    return (
        paths.join(ranked.select("tree", "leaf", "length"), ["tree", "leaf"])
        .join(turns, ["tree", "id"])
        .select("tree", "leaf", (F.col("length") - F.col("up")).alias("position"), "role", head.alias("head"), _escaped("text").alias("body"))
        .select(
            "tree", "leaf", "position", F.concat("head", "body", F.lit(CLOSE + "\n")).alias("formatted"),
            start.alias("loss_start"), (start + F.length("body")).alias("loss_end"),
        )
    )


_DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted paths back: per conversation the number and digest of its turns and of the text trained on.

    Rows arrive sorted and are digested one by one, so a conversation may have any length.
    """
    ordered = formatted.repartition("tree", "leaf").sortWithinPartitions("tree", "leaf", "position")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, counts, turns, loss = None, [0, 0, 0], hashlib.sha256(), hashlib.sha256()

        def done() -> pa.RecordBatch:
            values = [at[0], counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]]
            return pa.record_batch([pa.array([v]) for v in values], [c.split()[0] for c in _DIGEST.split(", ")])

        for batch in batches:
            for row in batch.to_pylist():
                if at != (row["tree"], row["leaf"]):
                    if at:
                        yield done()
                    at, counts, turns, loss = (row["tree"], row["leaf"]), [0, 0, 0], hashlib.sha256(), hashlib.sha256()
                role, text = map(unescaped, _TURN.fullmatch(row["formatted"]).groups())
                turns.update(f"{role}\n{text}\n".encode())
                trained = unescaped(row["formatted"][row["loss_start"] : row["loss_end"]]) if row["loss_start"] is not None else ""
                loss.update(trained.encode())
                counts = [counts[0] + 1, counts[1] + len(trained), counts[2] + len(row["formatted"])]
        if at:
            yield done()

    return ordered.mapInArrow(run, _DIGEST)
