"""Repair of conversations whose turns don't alternate, by the cheapest edits.

A sound conversation has an optional system message, then user and assistant in turn.
The cheapest edits are a shortest path (Viterbi), followed from the end of a conversation
to its start: before each message stand four costs, one for each speaker so far. A long
conversation is cut into chunks that are worked on at once. Each starts from a guess of
the costs behind it. Then a chunk is run again from the true ones, but only until its
costs differ from the earlier ones by a constant, since from there on nothing changes.
With all costs known, the edits are read off from the start.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from carelake.llm.words import WORD
from carelake.session import new_work_dir, ship_code

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
#: Who has spoken: nobody, system, user, assistant. Who has to speak next, and the state then.
WANTED, SPOKEN = "uuau", (2, 2, 3, 2)
SPEAKERS = (None, "system", "user", "assistant")
#: Costs at the end: after a user message one must be inserted, after a system message two.
END = (0, 2 * INSERT, INSERT, 0)
#: A chunk has 2**CHUNK_BITS messages at most.
CHUNK_BITS = 16

Costs = tuple[int, int, int, int]


def kept_state(kind: str, state: int) -> int | None:
    """The state after a message that keeps its role, None if it can't stay here."""
    if kind.lower() == "s" and state == 0:
        return 1
    return SPOKEN[state] if kind.lower() == WANTED[state] else None


def choices(kind: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, its cost, state after it) for a message. Its kind is the initial of its role,
    a capital if the text is truncated, "x" for other roles, "-" if it has to go."""
    yield "D", DELETE, state
    if kind != "-":
        more = TRUNCATED if kind.isupper() else 0
        if (after := kept_state(kind, state)) is not None:
            yield "K", more, after
        yield "R", REROLE + more, SPOKEN[state]


def costs_before(kind: str, after: Costs) -> Costs:
    """Costs before a message from those behind it."""
    none, system, user, assistant = (min(cost + after[to] for _, cost, to in choices(kind, s)) for s in range(4))
    user, assistant = min(user, INSERT + assistant), min(assistant, INSERT + user)
    return min(none, INSERT + user), min(system, INSERT + user), user, assistant


def relative(costs: Costs) -> Costs:
    """The costs less the smallest: equal for vectors that differ by a constant."""
    return tuple(c - min(costs) for c in costs)


def corrected(kinds: str, after: Costs | None, before: Costs | None, true_after: Costs, step) -> Costs:
    """Relative costs before a chunk, given that ``after`` led to ``before`` (both null if it hasn't run yet).

    ``step(kind, costs)`` gives relative costs.
    """
    for kind in reversed(kinds):
        if after == true_after:
            return before
        after, true_after = after and step(kind, after), step(kind, true_after)
    return true_after


def cheapest_edits(kinds: str, after: Costs, state: int, last: bool) -> tuple[list[tuple], int]:
    """Edits of a chunk from the state before it, as (edit, cost, who speaks), and the state behind it.

    Of equally cheap edits the first in ASCII order are taken. Only a conversation's
    last chunk inserts messages behind its end.
    """
    costs = [after]
    for kind in reversed(kinds):
        costs.append(costs_before(kind, costs[-1]))
    costs.reverse()
    edits, at = [], 0
    while at < len(kinds) or (last and state not in (0, 3)):
        found = [("I", INSERT, SPOKEN[state], at)]
        if at < len(kinds):
            found += [(edit, cost, to, at + 1) for edit, cost, to in choices(kinds[at], state)]
        edit, cost, to, then = min(f for f in found if f[1] + costs[f[3]][f[2]] == costs[at][state])
        edits.append((edit, cost, None if edit == "D" else to))
        state, at = to, then
    return edits, state


def sorted_messages(messages: DataFrame) -> DataFrame:
    """The messages in a written table, ``place`` counting up by conversation and turn.

    Ties go by role, then by a hash of the text; equal messages go by their number in
    the scan, so that many copies still spread over tasks.
    """
    path = new_work_dir(messages.sparkSession, "turns")
    order = ["conv_id", "turn", "role", "text_hash", "copy"]
    (messages.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                     F.coalesce("text", F.lit("")).alias("text"))
     .withColumns({"text_hash": F.sha2("text", 256), "copy": F.monotonically_increasing_id()})
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).drop("copy").write.parquet(path))
    return messages.sparkSession.read.parquet(path)


def judged_messages(turns: DataFrame) -> DataFrame:
    """Adds to sorted messages their first fault (blank, duplicate, truncated or null) and their kind."""
    firsts = turns.groupBy("conv_id", "role", "text_hash").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("is_first").isNull(), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("x")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), "-").when(F.col("fault") == "truncated", F.upper("initial"))
            .otherwise(F.col("initial")))
    return (turns.join(firsts, "place", "left").withColumns({"fault": fault, "initial": initial}).withColumn("kind", kind)
            .select("conv_id", "place", "turn", "initial", "fault", "kind"))


def chunks_of(judged: DataFrame) -> DataFrame:
    """(conv_id, start, kinds, initials, parts, last): the messages of each conversation as strings, in ``parts`` chunks."""
    message = F.struct("place", "kind", "initial")
    found = (judged.groupBy("conv_id", F.shiftright("place", CHUNK_BITS))
             .agg(F.array_sort(F.collect_list(message)).alias("m"))
             .select("conv_id", F.col("m")[0]["place"].alias("start"), F.array_join("m.kind", "").alias("kinds"),
                     F.array_join("m.initial", "").alias("initials")))
    same = Window.partitionBy("conv_id")
    return found.withColumns({"parts": F.count("*").over(same), "last": F.col("start") == F.max("start").over(same)})


def costs_behind(chunks: DataFrame, work: str) -> DataFrame:
    """(start, after) for chunks of conversations with several: the relative costs behind each.

    All but the last chunk start from a guess; those whose guess was wrong run again
    until no chunk changes the costs of the one before it.
    """
    none, end = F.lit(None).cast("array<int>"), F.array(*map(F.lit, END))
    state = chunks.select("conv_id", "start", "kinds", none.alias("after"), none.alias("before"), end.alias("true_after"))
    following = F.lead("before").over(Window.partitionBy("conv_id").orderBy("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = functools.cache(lambda kind, costs: relative(costs_before(kind, costs)))
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                after, before, true_after = (row[c] and tuple(row[c]) for c in ("after", "before", "true_after"))
                row["before"], row["after"] = corrected(row["kinds"], after, before, true_after, step), true_after
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.schema)
    for turn in itertools.count():
        state.mapInArrow(run, schema).write.parquet(f"{work}/costs-{turn}")
        state = chunks.sparkSession.read.parquet(f"{work}/costs-{turn}").withColumn("true_after", F.coalesce(following, end))
        if state.where("after != true_after").isEmpty():
            return state.select("start", "after")


def states_before(chunks: DataFrame) -> DataFrame:
    """(start, state) for chunks of conversations with several, whose ``after`` is known: who spoke before each.

    Every chunk is tried from all states; then a conversation's chunks are gone through
    in order, with four numbers for each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [{"conv_id": r["conv_id"], "start": r["start"],
                     "to": [cheapest_edits(r["kinds"], tuple(r["after"]), s, r["last"])[1] for s in range(4)]} for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([batch.schema.field("conv_id"), ("start", pa.int64()), ("to", pa.list_(pa.int32()))]))

    kind = chunks.schema["conv_id"].dataType.simpleString()
    tried = (chunks.select("conv_id", "start", "kinds", "after", "last").mapInArrow(run, f"conv_id {kind}, start long, to array<int>")
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("start", "to"))).alias("chunks")))
    states = F.aggregate("chunks", F.array(F.lit(0)), lambda done, c: F.concat(done, F.array(c["to"][F.element_at(done, -1)])))
    return tried.select(F.inline(F.arrays_zip(F.col("chunks.start").alias("start"), states.alias("state")))).where("start is not null")


def edits_of(judged: DataFrame) -> DataFrame:
    """(conv_id, start, step, place, edit, cost, speaker): the cheapest edits, in order of start and step.

    Edits are (K)eep, (R)erole, (D)elete and (I)nsert. ``place`` is the message's, null
    for inserted ones; ``speaker`` is system, user, assistant, or null where deleted.
    """
    ship_code()
    spark, work = judged.sparkSession, new_work_dir(judged.sparkSession, "repair")
    chunks_of(judged).drop("initials").write.parquet(f"{work}/chunks")
    chunks = spark.read.parquet(f"{work}/chunks")
    several = chunks.where("parts > 1")
    if several.isEmpty():
        chunks = chunks.withColumns({"after": F.lit(None).cast("array<int>"), "state": F.lit(0)})
    else:
        behind = costs_behind(several, work)
        states = states_before(several.join(behind, "start"))
        chunks = chunks.join(behind, "start", "left").join(states, "start", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = functools.lru_cache(100_000)(cheapest_edits)
        for batch in batches:
            for row in batch.to_pylist():
                edits, _ = find(row["kinds"], tuple(row["after"] or END), row["state"] or 0, row["last"])
                edit, cost, to = zip(*edits)
                inserted = np.array(edit) == "I"
                place = row["start"] + np.cumsum(~inserted) - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["conv_id"]] * len(edits), batch.schema.field("conv_id").type), pa.array([row["start"]] * len(edits), pa.int64()),
                    pa.array(np.arange(len(edits))), pa.array(place, mask=inserted), pa.array(edit), pa.array(cost, pa.int64()),
                    pa.array([to and SPEAKERS[to] for to in to], pa.string())], names=["conv_id", "start", "step", "place", "edit", "cost", "speaker"])

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.select("conv_id", "start", "kinds", "after", "state", "last").mapInArrow(
        run, f"conv_id {kind}, start long, step long, place long, edit string, cost long, speaker string")


def edited_messages(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """The edits with the role and text of each message that is left; inserted ones have an empty text."""
    own = turns.select("place", F.col("role").alias("own"), F.col("text").alias("said"))
    stays = F.col("edit") != "D"
    return edits.join(own, "place", "left").select(
        *(c for c in edits.columns if c not in ("place", "speaker")), F.when(F.col("edit") == "K", F.col("own")).otherwise(F.col("speaker")).alias("role"),
        F.when(stays, F.coalesce("said", F.lit(""))).alias("text"))


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """(conv_id, start, step, edit, cost, role, text): every edit of every conversation, in order of start and step.

    ``messages`` has conv_id, turn, role and text. Blank messages and repeats of an earlier
    one of the conversation always go. Null turns come first; a null role or text counts
    as empty; messages without conv_id are one conversation. Roles count by their
    initial, and only system, user and assistant can stay.
    """
    turns = sorted_messages(messages)
    return edited_messages(turns, edits_of(judged_messages(turns)))
