"""DuckDB SQL fragments mirroring the column builders.

They are used to state, in plain SQL, what several jobs must return, so the
Spark plans can be checked against an independent engine.
"""

from __future__ import annotations

from carelake.functions.text import WHITE_SPACE

TOKENS = "('', 'NA', 'N/A', 'null', 'None')"
_LAYOUTS = ("%Y-%m-%d", "%m/%d/%Y", "%d-%b-%Y", "%Y%m%d")


def trim(x: str) -> str:
    return f"trim({x}, '{WHITE_SPACE}')"


def clean(x: str) -> str:
    return f"(CASE WHEN {trim(x)} IN {TOKENS} THEN NULL ELSE {trim(x)} END)"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def ts(x: str) -> str:
    c = clean(x)
    tries = []
    for f in _LAYOUTS:
        tries.append(f"try_strptime({c}, '{f} %H:%M:%S')")
        tries.append(f"try_strptime({c}, '{f}')")
    return "coalesce(" + ", ".join(tries) + ")"


def slug(x: str, blank: str | None = "'unknown'") -> str:
    key = f"translate(lower({trim(x)}), ' /-', '___')"
    if blank is None:
        return key
    return f"(CASE WHEN {x} IS NULL OR {trim(x)} = '' THEN {blank} ELSE {key} END)"


def yes_no(x: str) -> str:
    u = f"upper({trim(x)})"
    return f"(CASE WHEN {u} IN ('Y','YES','TRUE') THEN true WHEN {u} IN ('N','NO','FALSE') THEN false END)"


def pathogenic(x: str) -> str:
    return f"coalesce(lower({trim(x)}) IN ('pathogenic', 'likely pathogenic'), false)"


def latest(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE ingest_date = (SELECT max(ingest_date) FROM {table}))"
