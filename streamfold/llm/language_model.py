"""Score texts by context-tree weighting over bytes, and with a word baseline.

A text is modelled as its words, lower case, each closed by a space, and one line end after the
last. Every byte is eight binary decisions. A decision has a Krichevsky-Trofimov estimate after each
context of nought to five bytes, and context-tree weighting mixes these depths by how well each of
them predicted the training texts. The tree is a table with a row for each longest context and next
byte, so it grows with the texts. All contexts that end in the same two bytes are weighed together in one
task; the two shortest depths, of 65,280 decisions at most, are joined on the driver and sent back.
The counts behind this, and the word counts of the baseline, come from all training texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamfold.llm.lookup import stored
from streamfold.llm.words import LOWER, SPACE, hash_words, text_blocks

DEPTH = 5  # bytes in the longest context; with the next byte they fit a long
TOGETHER = 1 << 18  # rows of the tree that are weighed at a time, or all with the same last two bytes
GROUP_BYTES = 32 << 20  # texts that ask for the costs of their contexts together
FREQUENT = 1 << 17  # words whose counts are sent to all tasks; the others are joined
END = 1  # the hash that stands for a text's end


def byte_stream(raw: np.ndarray, offsets: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The modelled bytes of a block of texts, each below the bytes before it, and where texts begin.

    In a code the last byte before comes first, so that contexts with the same ending are neighbours.

    ``words`` tells where each text's words begin, as ``hash_words`` gives it.
    """
    inside = ~SPACE[raw]
    at = np.flatnonzero(inside)
    done = np.concatenate([[0], np.cumsum(inside)])[offsets]  # letters before each text
    texts = np.arange(len(offsets))
    starts = done + words + texts
    out = np.full(starts[-1], 32, np.uint8)
    out[starts[1:] - 1] = 10
    text = np.searchsorted(offsets, at, "right") - 1
    new = (np.diff(at, prepend=-2) > 1) | (np.diff(text, prepend=-1) > 0)  # first letters of words
    out[np.arange(len(at)) + np.cumsum(new) - 1 + text] = LOWER[raw[at]]
    codes = out.astype(np.int64)
    for k in range(1, DEPTH + 1):
        before = np.full(len(out), 10, np.int64)
        before[k:] = out[: max(len(out) - k, 0)]
        for j in range(k):
            before[(starts[:-1] + j)[starts[:-1] + j < starts[1:]]] = 10
        codes |= before << 8 * (DEPTH + 1 - k)
    return codes, starts


def _totals(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(codes), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts), len(found)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words (kind 0) and bytes after their contexts (kind 1)."""
    for batch in batches:
        parts: tuple[list, list] = ([], [])
        for _, raw, offsets in text_blocks(batch["text"]):
            words, begins = hash_words(raw, offsets)
            ends = np.full(len(offsets) - 1, END, np.uint64)
            parts[0].append(np.unique(np.concatenate([words, ends]), return_counts=True))
            parts[1].append(np.unique(byte_stream(raw, offsets, begins)[0], return_counts=True))
        for kind, found in enumerate(parts):
            if found:
                codes, counts = _totals(*map(list, zip(*found)))
                yield pa.RecordBatch.from_pydict({"kind": pa.array(np.full(len(codes), kind, np.int32)), "code": codes.view(np.int64), "n": counts})


def count(docs: DataFrame) -> DataFrame:
    """(kind, code, n) over all texts; a null text counts as empty."""
    rows = docs.select("text").mapInArrow(_count, "kind int, code long, n long")
    return stored(rows.groupBy("kind", "code").agg(F.sum("n").alias("n")), "counts")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Logarithm of the gamma function for x > 0."""
    y = x + 6
    series = (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


class Decisions(NamedTuple):
    """Binary decisions after the contexts of one depth. A decision's key is its context and the bits before."""

    keys: np.ndarray
    ones: np.ndarray
    all: np.ndarray
    weighted: np.ndarray  # log probability of the training bits by this depth and the longer ones
    share: np.ndarray  # of this depth's estimate in that
    place: np.ndarray  # which of these decisions each one of the next depth belongs to


def weigh(keys: np.ndarray, ones: np.ndarray, every: np.ndarray, longer: np.ndarray | None) -> Decisions:
    """Merge entries with equal keys; ``longer`` has the log probabilities by longer contexts, if any."""
    keys, place = np.unique(keys, return_inverse=True)
    ones, every = np.bincount(place, ones, len(keys)), np.bincount(place, every, len(keys))
    own = log_gamma(ones + 0.5) + log_gamma(every - ones + 0.5) - math.log(math.pi) - log_gamma(every + 1.0)
    if longer is None:
        return Decisions(keys, ones, every, own, np.ones(len(keys)), place)
    weighted = np.logaddexp(own, np.bincount(place, longer, len(keys))) - math.log(2)
    return Decisions(keys, ones, every, weighted, np.exp(own - math.log(2) - weighted), place)


def shorter(keys: np.ndarray) -> np.ndarray:
    """Keys of the same decisions after contexts with one byte less."""
    return keys >> 16 << 8 | keys & 255


def branches(codes: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, list[Decisions]]:
    """One of the eight decisions of every code, after contexts from the longest down to two bytes."""
    byte = codes & 255
    one = byte >> (7 - bit) & 1
    depths = [weigh(codes >> 8 << 8 | 1 << bit | byte >> (8 - bit), n * one, n, None)]
    while len(depths) < DEPTH - 1:
        last = depths[-1]
        depths.append(weigh(shorter(last.keys), last.ones, last.all, last.weighted))
    return one, depths


def _by_ending(rows: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted rows (code, n) in groups that hold all contexts with the same last two bytes."""
    codes, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in rows:
        codes, n = np.concatenate([codes, batch["code"].to_numpy()]), np.concatenate([n, batch["n"].to_numpy()])
        if len(codes) > TOGETHER:
            cut = int(np.searchsorted(codes, codes[-1] >> 8 * (DEPTH - 1) << 8 * (DEPTH - 1)))
            if cut:
                yield codes[:cut], n[:cut]
                codes, n = codes[cut:], n[cut:]
    if len(codes):
        yield codes, n


def _endings(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the longer contexts contribute to each decision after a single byte."""
    for codes, n in _by_ending(rows):
        for bit in range(8):
            last = branches(codes, n, bit)[1][-1]
            keys, place = np.unique(shorter(last.keys), return_inverse=True)
            sums = {name: np.bincount(place, getattr(last, name)) for name in ("ones", "all", "weighted")}
            yield pa.RecordBatch.from_pydict({"key": keys, **sums})


def byte_costs(counts: DataFrame) -> DataFrame:
    """(code, cost): log10 probability of the byte in each code after the context in it.

    ``counts`` has (code, n), each code once; those with n = 0 were not seen in training, and their
    probability comes from the longest context that was.
    """
    spark = counts.sparkSession
    rows = counts.repartition(F.shiftright("code", 8 * (DEPTH - 1))).sortWithinPartitions("code")
    ends = rows.mapInArrow(_endings, "key long, ones double, all double, weighted double")
    ends = ends.groupBy("key").agg(*(F.sum(name).alias(name) for name in ("ones", "all", "weighted"))).toPandas()
    after_one = weigh(*(ends[name].to_numpy() for name in ("key", "ones", "all", "weighted")))
    after_none = weigh(shorter(after_one.keys), after_one.ones, after_one.all, after_one.weighted)
    sent = spark.sparkContext.broadcast((after_one, after_none))

    def costs(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after_one, after_none = sent.value
        for codes, n in _by_ending(rows):
            total = np.zeros(len(codes))
            for bit in range(8):
                one, depths = branches(codes, n, bit)
                # Where in the next depth each decision is: found when it was merged, or by its key.
                ends = np.searchsorted(after_one.keys, shorter(depths[-1].keys))
                at, chance, seen = slice(None), np.zeros(len(codes)), np.zeros(len(codes), bool)
                for depth, place in [*((d, d.place) for d in depths), (after_one, ends), (after_none, after_none.place)]:
                    at = place[at]
                    ones, every, share = depth.ones[at], depth.all[at], depth.share[at]
                    own = (np.where(one, ones, every - ones) + 0.5) / (every + 1)
                    chance = np.where(seen, share * own + (1 - share) * chance, own)
                    seen = every > 0
                total += np.log10(chance)
            yield pa.RecordBatch.from_pydict({"code": codes, "cost": total.astype(np.float32)})

    return rows.mapInArrow(costs, "code long, cost float")


def _contexts(texts: pa.Table) -> pa.Table:
    """The distinct codes of a group of texts."""
    found = [np.zeros(0, np.int64)]
    for batch in texts.to_batches():
        for _, raw, offsets in text_blocks(batch["text"]):
            found.append(np.unique(byte_stream(raw, offsets, hash_words(raw, offsets)[1])[0]))
    codes = np.unique(np.concatenate(found))
    return pa.table({"part": np.full(len(codes), texts["part"][0].as_py(), np.int64), "code": codes})


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score, score and bits_per_byte.

    Tokens are words and one end for each text. ``base_score`` sums log10((c + 1) / (N + V + 1)) over
    them, c being a token's count among the N training tokens, V of them distinct. ``score`` is the
    byte model's log10 probability of the same tokens. A null text counts as empty.
    """
    counts = count(training)
    words = counts.where("kind = 0").select("code", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = words.orderBy(F.desc("n"), "code").limit(FREQUENT).toPandas().sort_values("code")
    sent = docs.sparkSession.sparkContext.broadcast((often.code.to_numpy(np.int64), often.n.to_numpy(np.int64)))
    # Texts are dealt into groups; each group fetches the costs of the contexts that it holds.
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(size // GROUP_BYTES + 1)).alias("part")
    texts = docs.select(F.col("doc_id").cast("long"), "text", part)
    asked = stored(texts.groupBy("part").applyInArrow(_contexts, "part long, code long"), "asked-contexts")
    seen = counts.where("kind = 1").select("code", "n").union(asked.select("code", F.lit(0).cast("long")))
    costs = asked.join(byte_costs(stored(seen.groupBy("code").agg(F.sum("n").alias("n")), "contexts")), "code")

    def look(texts: pa.Table, costs: pa.Table) -> pa.Table:
        """One row of sums for each text, and one for each of its words that is not a frequent one."""
        codes, known = sent.value
        order = np.argsort(costs["code"].to_numpy())
        contexts, cost = costs["code"].to_numpy()[order], costs["cost"].to_numpy()[order]
        out = []
        for batch in texts.to_batches():
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, raw, offsets in text_blocks(batch["text"]):
                found, begins = hash_words(raw, offsets)
                stream, starts = byte_stream(raw, offsets, begins)
                size = len(offsets) - 1
                text = np.concatenate([np.repeat(np.arange(size), np.diff(begins)), np.arange(size)])
                found = np.concatenate([found, np.full(size, END, np.uint64)]).view(np.int64)
                place = np.searchsorted(codes, found).clip(max=max(len(codes) - 1, 0))
                hit = codes[place] == found if len(codes) else np.zeros(len(found), bool)
                n = known[place[hit]]
                own = ids[row : row + size]
                order = np.argsort(stream)  # searching in order is several times faster
                each = np.empty(len(stream))
                each[order] = cost[np.searchsorted(contexts, stream[order])]
                spelt = np.add.reduceat(each, starts[:-1])
                rare, times = np.unique(np.stack([text[~hit], found[~hit]]), axis=1, return_counts=True) if (~hit).any() else (np.zeros((2, 0), int), np.zeros(0, int))
                none = np.zeros(len(times))
                out.append(pa.table({
                    "doc_id": np.concatenate([own, own[rare[0]]]).astype(np.int64),
                    "code": np.concatenate([own.astype(np.int64), rare[1]]),
                    "times": np.concatenate([np.zeros(size, int), times]),
                    "tokens": np.concatenate([np.diff(begins) + 1, none.astype(int)]),
                    "known": np.concatenate([np.bincount(text[hit], minlength=size), none.astype(int)]),
                    "base": np.concatenate([np.bincount(text[hit], np.log10(n + 1.0), size), none]),
                    "spelt": np.concatenate([spelt, none]),
                    "size": np.concatenate([np.diff(starts), none.astype(int)]),
                }))
        return pa.concat_tables(out)

    kinds = "doc_id long, code long, times long, tokens long, known long, base double, spelt double, size long"
    rows = texts.groupBy("part").cogroup(costs.groupBy("part")).applyInArrow(look, kinds)
    joined = rows.join(words, "code", "left")
    sums = joined.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"),
        F.sum(F.col("known") + F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base"),
        F.sum("spelt").alias("score"),
        F.sum("size").alias("size"),
    )
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score",
        (-F.col("score") / F.log10(F.lit(2.0)) / F.col("size")).alias("bits_per_byte"),
    )
