"""A plain, sequential Python model of decoding and moderation, used to check the Spark jobs.

It reads records with pyarrow, decodes JSON with Python's parser, and folds every action and
message one by one in arrival order, exactly as a single-threaded consumer would.
"""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import regex

WHITESPACE = regex.compile(r"[\t\n\x0B\f\r\x85\p{Z}]+")
TRIM = ".,!?;:\"'"

MESSAGE_FIELDS = {"id": "text", "from": "text", "to": "text", "content": "text", "timestamp": "int"}
BLOCK_FIELDS = {"blocker_id": "text", "blocked_id": "text", "action": "text", "timestamp": "int"}
CENSOR_FIELDS = {"word": "text", "action": "text", "timestamp": "int"}
TOPIC_FIELDS = {"messages": MESSAGE_FIELDS, "blocked_users": BLOCK_FIELDS, "censor-actions": CENSOR_FIELDS}


class _Invalid(Exception):
    pass


def _no_constants(name):
    raise _Invalid(name)


def go_decode(raw: bytes | None, fields: dict[str, str]):
    """Decode like Go's encoding/json into a struct: None when the value is rejected."""
    if raw is None:
        return None
    text = raw.decode("utf-8", errors="replace")
    try:
        doc = json.loads(text, object_pairs_hook=lambda pairs: ("obj", pairs), parse_constant=_no_constants)
    except (ValueError, _Invalid):
        return None
    out = {name: ("" if kind == "text" else 0) for name, kind in fields.items()}
    if doc is None:
        return out
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None
    for key, value in doc[1]:
        name = key.lower()
        if name not in fields:
            continue
        kind = fields[name]
        if value is None:
            out[name] = "" if kind == "text" else 0
        elif kind == "text" and isinstance(value, str):
            out[name] = value
        elif kind == "int" and type(value) is int and -(2**63) <= value < 2**63:
            out[name] = value
        else:
            return None
    return out


def fold_case(s: str) -> str:
    return "".join("i" if ch == "İ" else ch.lower() for ch in s)


def mask(content: str, in_dictionary) -> tuple[str, list[str]]:
    toks = [t for t in WHITESPACE.split(content) if t != ""]
    hits = []
    out = []
    for t in toks:
        key = fold_case(t.strip(TRIM))
        if in_dictionary(key):
            hits.append(key)
            out.append("*" * len(t.encode("utf-8")))
        else:
            out.append(t)
    return (" ".join(out) if hits else content), hits


def load_records(path: str) -> list[dict]:
    rows = pq.read_table(path).to_pylist()
    seen = {}
    for r in rows:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return sorted(seen.values(), key=lambda r: (r["timestamp"], r["topic"], r["partition"], r["offset"]))


def key_text(b: bytes | None):
    return None if b is None else b.decode("utf-8", errors="replace")


def moderate(records: list[dict]) -> dict:
    """Fold all chat records in arrival order; returns per-message outcomes and final state."""
    blocks: dict[tuple[str, str], tuple[str, int, int]] = {}
    dictionaries: dict[str, dict[str, tuple[str, int]]] = {}
    audit = {}
    block_changelog = {}
    dict_changelog = {}
    list_size: dict[str, int] = {}
    for r in records:
        topic = r["topic"]
        if topic not in TOPIC_FIELDS:
            continue
        d = go_decode(r["value"], TOPIC_FIELDS[topic])
        if d is None:
            continue
        owner = key_text(r["key"])
        coords = (r["partition"], r["offset"])
        if topic == "blocked_users":
            if d["action"] not in ("block", "unblock") or owner is None:
                continue
            pair = (owner, d["blocked_id"])
            was = blocks.get(pair, ("unblock",))[0] == "block"
            blocks[pair] = (d["action"], d["timestamp"], r["offset"])
            now = d["action"] == "block"
            list_size[owner] = list_size.get(owner, 0) + int(now) - int(was)
            block_changelog[coords] = (owner, d["action"], list_size[owner])
        elif topic == "censor-actions":
            if d["action"] not in ("add", "remove") or owner is None:
                continue
            entries = dictionaries.setdefault(owner, {})
            k = fold_case(d["word"])
            if d["action"] == "add":
                entries[k] = (d["word"], d["timestamp"])
            else:
                entries.pop(k, None)
            dict_changelog[r["offset"]] = (owner, d["word"], d["action"], len(entries))
        else:
            last = blocks.get((d["to"], d["from"]))
            if last is not None and last[0] == "block":
                audit[coords] = ("blocked", d, None, [], last[2])
                continue
            current = dictionaries.get("global", {})
            after, hits = mask(d["content"], lambda k: k in current)
            audit[coords] = ("censored" if hits else "forwarded", d, after, hits, None)
    return {
        "audit": audit,
        "blocks": blocks,
        "dictionaries": dictionaries,
        "block_changelog": block_changelog,
        "dict_changelog": dict_changelog,
    }
