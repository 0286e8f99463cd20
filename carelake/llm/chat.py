"""Chat transcripts from reply trees, as training text with a loss mask.

A transcript is a row of turns, each ``<|role|>text</turn>``. Backslashes and angle
brackets inside roles and texts are escaped, so that no text can open or close a turn,
and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Backslash first; each becomes a backslash and a letter, so that undoing it is unambiguous.
ESCAPES = {"\\": "\\b", "<": "\\l", ">": "\\g"}
END = "</turn>"


def escaped(text: Column) -> Column:
    for raw, safe in ESCAPES.items():
        text = F.replace(text, F.lit(raw), F.lit(safe))
    return text


def unescaped(text: Column) -> Column:
    for raw, safe in reversed(ESCAPES.items()):
        text = F.replace(text, F.lit(safe), F.lit(raw))
    return text


def as_replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees: each turn answers the one before.

    Null turns come last; rows with equal turns go by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    number = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", number.alias("message_id"), F.when(number > 1, number - 1).alias("parent_id"),
                                "role", "text", F.lit(0.0).alias("score"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, message_id, up): every message on the way from a leaf to its root, ``up`` steps above the leaf.

    Each round doubles the reach: it joins the paths so far, and the ancestors known so
    far, with the ancestors one reach further up.
    """
    above = messages.where("parent_id is not null").select("conv_id", "message_id", F.col("parent_id").alias("ancestor"))
    leaves = messages.join(above.select("conv_id", F.col("ancestor").alias("message_id")), ["conv_id", "message_id"], "left_anti")
    paths = leaves.select("conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("up"))
    above, reach = above.checkpoint(), 1
    while not above.isEmpty():
        further = (paths.join(above, ["conv_id", "message_id"])
                   .select("conv_id", "leaf", F.col("ancestor").alias("message_id"), F.col("up") + reach))
        paths = paths.union(further).checkpoint()
        up = above.select("conv_id", F.col("message_id").alias("ancestor"), F.col("ancestor").alias("top"))
        above = above.join(up, ["conv_id", "ancestor"]).select("conv_id", "message_id", F.col("top").alias("ancestor")).checkpoint()
        reach *= 2
    return paths


def chat_transcripts(messages: DataFrame, branches: int = 1, learned_role: str = "assistant") -> DataFrame:
    """(conv_id, leaf, rank, formatted, loss_spans) for the best ``branches`` of every reply tree.

    ``messages``: conv_id, message_id, parent_id, role, text, score. A branch ranks by the
    mean score of its messages (null: 0), then by its leaf's id. ``loss_spans`` holds
    start (from 0) and length of every text of ``learned_role``. Null roles and texts are empty.
    Messages with a null conv_id make up one conversation; further columns are ignored.
    Replies must not form rings.
    """
    # A struct joins with its like also where the id inside is null.
    messages = messages.select(F.struct("conv_id").alias("conv_id"), "message_id", "parent_id", "role", "text", "score")
    paths = reply_paths(messages)
    ranked = (paths.join(messages.select("conv_id", "message_id", "score"), ["conv_id", "message_id"])
              .groupBy("conv_id", "leaf").agg(F.avg(F.coalesce("score", F.lit(0.0))).alias("score")))
    rank = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.desc("score"), "leaf"))
    chosen = ranked.withColumn("rank", rank).where(F.col("rank") <= branches).drop("score")

    opening = F.concat(F.lit("<|"), escaped(F.coalesce("role", F.lit(""))), F.lit("|>"))
    turns = (paths.join(chosen, ["conv_id", "leaf"]).join(messages.drop("score", "parent_id"), ["conv_id", "message_id"])
             .select("conv_id", "leaf", "rank", "up", opening.alias("opening"), escaped(F.coalesce("text", F.lit(""))).alias("said"),
                     (F.coalesce("role", F.lit("")) == learned_role).alias("learned")))
    length = F.length("opening") + F.length("said") + len(END)
    before = F.sum(length).over(Window.partitionBy("conv_id", "leaf").orderBy(F.desc("up"))) - length
    turn = F.struct((-F.col("up")).alias("place"), F.concat("opening", "said", F.lit(END)).alias("turn"), "learned",
                    F.struct((before + F.length("opening")).alias("start"), F.length("said").alias("length")).alias("span"))
    whole = turns.withColumn("turn", turn).groupBy("conv_id", "leaf", "rank").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id.conv_id", "leaf", "rank", F.array_join("turns.turn", "").alias("formatted"),
                        F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"))


def read_transcripts(transcripts: DataFrame) -> DataFrame:
    """(conv_id, leaf, turns, learned) read back from formatted text and loss spans.

    ``turns`` has role and text of every turn, ``learned`` the texts under the loss mask.
    """
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "|>", 1)
        return F.struct(unescaped(F.substr(role, F.lit(3))).alias("role"),
                        unescaped(F.substr(piece, F.length(role) + 3)).alias("text"))

    pieces = F.split("formatted", END)
    learned = lambda span: unescaped(F.substr("formatted", span["start"].cast("int") + 1, span["length"]))
    return transcripts.select("conv_id", "leaf", F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn).alias("turns"),
                              F.transform("loss_spans", learned).alias("learned"))
