"""Chat formatting: the best paths through reply trees, each as one conversation in one string.

A turn is written ``<s>role``, a line feed, the text and ``</s>``.  Control strings inside a text get a
backslash after their first character, so a text can neither end its turn nor start another one, and
``read_chats`` takes it out again.  ``loss_spans`` marks what a model should learn to write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.session import ensure_checkpoint_dir

# What follows the first character of a control string: <s> </s> [INST] [/INST] <<SYS>> <</SYS>>
REST = r"(?=/?s>|/?INST\]|</?SYS>>)"
PLAIN, ESCAPED = re.compile(r"([<\[])(\\*)" + REST), re.compile(r"([<\[])\\(\\*)" + REST)
TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)
TURNS_TYPE = "array<struct<role:string,text:string>>"


def escape(text: str) -> str:
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def escape_role(role: str) -> str:
    """A role as one line; backslashes are doubled to tell a line feed from a written ``\\n``."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(line))


def reply_paths(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """(tree_id, rank, node_id, position): the ``branches`` paths from root to leaf with the highest total ``score``.

    A path has one row for each turn, from position 1.  ``nodes`` has tree_id,
    node_id, parent_id and score; a parent that is null, unknown or the node itself makes a root.  Turns
    whose parents form a ring, and those below them, have no root and are in no path.

    Every self-join doubles how far each turn's pointer reaches, so a tree of depth d takes log2(d) joins.
    Pointers of all lengths are kept, and lead from the chosen leaves back through all their turns; no
    turn ever holds its whole path.  Ties go to the smaller leaf.
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    key = ["tree_id", "node_id"]
    keyed = nodes.where("tree_id is not null and node_id is not null").dropDuplicates(key)
    names = keyed.select("tree_id", F.col("node_id").alias("up"), F.lit(True).alias("__known"))
    known = keyed.select(*key, F.expr("nullif(parent_id, node_id)").alias("up"), F.coalesce("score", F.lit(0.0)).alias("score"))
    known = known.join(names, ["tree_id", "up"], "left").select(
        *key, F.when(F.col("__known"), F.col("up")).alias("up"), "score", F.lit(1).cast("long").alias("depth")
    ).checkpoint()
    whole, partial = known.where("up is null"), known.where("up is not null")
    jumps = []
    # In a ring pointers never end, so they go no further than the largest tree is deep.
    largest = known.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while len(jumps) < int(largest).bit_length() and not partial.isEmpty():
        jumps.append(partial.select(*key, "up"))
        above = whole.union(partial).select(
            "tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further")
        )
        longer = partial.join(above, ["tree_id", "up"]).select(
            *key, F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"), (F.col("depth") + F.col("further")).alias("depth")
        ).checkpoint()
        whole, partial = whole.union(longer.where("up is null")), longer.where("up is not null")
    inner = known.where("up is not null").select("tree_id", F.col("up").alias("node_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), "node_id")
    ranked = whole.join(inner, key, "left_anti").withColumn("rank", F.row_number().over(best))
    path = ranked.where(F.col("rank") <= branches).select("tree_id", "rank", "node_id", F.col("depth").alias("position")).checkpoint()
    for power, jump in reversed(list(enumerate(jumps))):
        back = path.join(jump, key).select("tree_id", "rank", F.col("up").alias("node_id"), (F.col("position") - (1 << power)).alias("position"))
        path = path.union(back).checkpoint()
    return path


def _write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        chats, masks = [], []
        for turns in frame["turns"]:
            parts, spans, length = [], [], 0
            for turn in turns:
                head, text = f"<s>{escape_role(turn['role'] or '')}\n", escape(turn["text"] or "")
                if turn["role"] == "assistant":
                    spans.append({"start": length + len(head), "length": len(text)})
                parts += [head, text, "</s>"]
                length += len(head) + len(text) + 4
            chats.append("".join(parts))
            masks.append(spans)
        yield frame[["tree_id", "rank"]].assign(chat=chats, loss_spans=masks)


def format_chats(nodes: DataFrame, branches: int = 1) -> DataFrame:
    """One row per chosen path: tree_id, rank, ``chat`` and ``loss_spans`` (start and length in characters).

    ``nodes`` is as in ``reply_paths``, with role and text; null counts as empty.  Of rows that repeat a
    tree_id and node_id one counts.  Texts of the role ``assistant`` are under the loss, without the marks around them.
    """
    steps = reply_paths(nodes, branches)
    texts = nodes.select("tree_id", "node_id", "role", "text").dropDuplicates(["tree_id", "node_id"])
    turns = (
        steps.join(texts, ["tree_id", "node_id"])
        .groupBy("tree_id", "rank")
        .agg(F.array_sort(F.collect_list(F.struct("position", "role", "text"))).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    )
    return turns.mapInPandas(_write, "tree_id long, rank int, chat string, loss_spans array<struct<start:long,length:long>>")


def _read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        turns = [[{"role": unescape_role(r), "text": unescape(t)} for r, t in TURN.findall(chat)] for chat in frame["chat"]]
        loss = [
            "".join(unescape(chat[s["start"] : s["start"] + s["length"]]) for s in spans)
            for chat, spans in zip(frame["chat"], frame["loss_spans"], strict=True)
        ]
        yield frame[["tree_id", "rank"]].assign(turns=turns, loss_text=loss, chat_chars=frame["chat"].map(len))


def read_chats(chats: DataFrame) -> DataFrame:
    """Turns and the text under the loss, read back from the rows of ``format_chats``."""
    return chats.mapInPandas(_read, f"tree_id long, rank int, turns {TURNS_TYPE}, loss_text string, chat_chars long")


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as trees in which every turn replies to the one before.

    Rows of the same turn follow each other, by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").alias("tree_id"),
        F.row_number().over(order).cast("long").alias("node_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    ).withColumn("parent_id", F.expr("nullif(node_id - 1, 0)"))
