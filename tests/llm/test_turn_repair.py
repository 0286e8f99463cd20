"""Repair of conversations, against a search through all edits."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from carelake.llm import queries, turn_repair

ROWS = "conv_id long, turn long, role string, text string, start string, step string, place string"


def cheapest(rows):
    """(cost, audit, repaired rows) by best-first search; rows: role, text, has to go, is truncated."""
    heap, seen = [(0, "", 0, "", [])], set()
    while heap:
        cost, audit, at, initials, out = heapq.heappop(heap)
        if (at, initials[-1:]) in seen:
            continue
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, out
        seen.add((at, initials[-1:]))
        found = [("I", 2, at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            role, text, gone, short = rows[at]
            found.append(("D", 3, at + 1, None, None))
            if not gone:
                found += [("K", short, at + 1, role, text), *(("R", 2 + short, at + 1, r, text) for r in ("user", "assistant"))]
        for edit, more, then, role, text in found:
            now = initials + (role[:1] or "?" if role is not None else "")
            if re.fullmatch("s?(ua)*u?", now):
                heapq.heappush(heap, (cost + more, audit + edit, then, now, out + ([f"{role}:{text}"] if role is not None else [])))


def expected(messages):
    out = {}
    for conv in {m[0] for m in messages}:
        rows = sorted(((t, r or "", x or "") for c, t, r, x in messages if c == conv), key=lambda m: (
            m[0] is not None, m[0] or 0, m[1], hashlib.sha256(m[2].encode()).hexdigest()))
        seen, faults, judged = set(), [], []
        for _, role, text in rows:
            body = text.strip("\x20\t\n\v\f\r")
            fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else None
            seen.add((role, text))
            faults.append(fault)
            judged.append((role, text, fault in ("blank", "duplicate"), int(fault == "truncated")))
        turns = [t for t, _, _ in rows if t is not None]
        initials = [r[:1] for _, r, _ in rows]
        cost, audit, repaired = cheapest(judged)
        out[conv] = (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
                     sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
                     hashlib.sha256("\n".join(repaired).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def messages():
    """Made-up messages with every fault, and one long conversation of user messages alone."""
    rng = random.Random(6)
    out = [(c, t, rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]), rng.choice(["One.", "Two!", "Three", " ", None, f"{t}?", f"{t} ?\n", f"no {t}"]))
           for c in [*range(60), None] for t in [*range(rng.randint(1, 9)), *([None] if rng.random() < 0.2 else [])]]
    return out + [(-1, t // 2, "user", f"Text {t}.") for t in range(40)] + [(-2, t, "ua"[t % 2] if t % 7 else "s", f"{t}.") for t in range(1, 50)] + [out[0]] * 3


@pytest.mark.parametrize("chunk_bits", [16, 2])
def test_repairs_are_the_cheapest(spark, messages, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    frame = spark.createDataFrame([(*m, "a", "b", "c") for m in messages], ROWS)
    ids = frame.select("conv_id").union(spark.range(1000, 1001).toDF("conv_id"))
    got = {r[0]: tuple(r)[1:] for r in queries.structure_report(frame, ids).collect()}
    want = expected(messages) | {1000: (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())}
    assert {k: (got.get(k), w) for k, w in want.items() if got.get(k) != w} == {}
    assert len(got) == len(want)


def test_repaired_conversations_read_as_turns(spark):
    # Made-up messages: a user turn is missing, one text is cut off, one is blank.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "cut off"), (1, 3, "user", " ")]
    frame = spark.createDataFrame([(*r, "", "", "") for r in rows], ROWS)
    out = turn_repair.repaired_conversations(frame).orderBy("start", "step").collect()
    assert [(r.edit, r.role, r.text) for r in out] == [
        ("K", "system", "Be kind."), ("I", "user", ""), ("K", "assistant", "Hello."), ("D", None, None), ("D", None, None)]
    assert turn_repair.repaired_conversations(frame.where(F.lit(False))).collect() == []
