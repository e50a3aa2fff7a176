"""Group documents whose sets of word runs are nearly equal, by an exact similarity join.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Sets
are ordered rarest shingle first; two linked sets must then share a shingle in a short prefix, so
only prefixes are joined. Length, position and suffix filters drop most of what meets there, and
each pair that remains is compared once, on whole texts.

Copies never meet pair by pair. Equal sets become one node. Within a prefix shingle, nodes are
first compared with a few pivots; only pairs that these links leave in different groups follow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.components import components
from streamfold.llm.lookup import stored, texts_of
from streamfold.llm.words import hash_words, mix, shingles, text_blocks

COUNTERS = 1 << 17  # shared counters that tell frequent shingles from rare ones, at any corpus size
BINS = 256  # parts of a set whose sizes bound an overlap
FULL = 255  # a part this large says nothing
PIVOTS = 12  # nodes that all others with a prefix shingle are compared with first


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text; texts without words give empty sets."""
    for _, raw, offsets in text_blocks(column):
        words, begins = hash_words(raw, offsets)
        for a, b in zip(begins.tolist(), begins[1:].tolist()):
            yield np.unique(shingles(words[a:b], width))


def shingle_counts(docs: DataFrame, width: int) -> Broadcast[np.ndarray]:
    """About how many documents hold each shingle: counters of fixed number over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for found in shingle_sets(batch["text"], width):
                np.add.at(total, (found % np.uint64(COUNTERS)).astype(np.int64), 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"slot": slots, "n": total[slots]})

    rows = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(COUNTERS, np.int64)
    counts[rows.slot] = rows.n
    return docs.sparkSession.sparkContext.broadcast(counts)


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size and hash of its set, its prefix (rarest first), the sizes of its parts, and which are odd."""
    counts = shingle_counts(docs, width)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, prefixes, parts, odd = [], [], [], [], []
            for found in shingle_sets(batch["text"], width):
                n = len(found)
                length = n - -(-percent * n // 100) + 1 if n else 0
                # Rare shingles first. Counters hold noise of about the square root of their mean, so steps are coarse.
                common = np.log2(1 + counts.value[(found % np.uint64(COUNTERS)).astype(np.int64)]).astype(np.int64)
                sizes.append(n)
                keys.append(int(mix(np.array([mix(found).sum(dtype=np.uint64)], np.uint64))[0] >> np.uint64(1)))
                prefixes.append(found[np.lexsort((found, common))[:length]].view(np.int64))
                held = np.bincount((found >> np.uint64(56)).astype(np.int64), minlength=BINS)
                parts.append(held.clip(max=FULL).astype(np.uint8).tobytes())
                odd.append(np.packbits((held & 1).astype(np.uint8)).view(np.int64))
            ends = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            flat, bits = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (prefixes, odd))
            words = np.arange(len(odd) + 1, dtype=np.int32) * (BINS // 64)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, flat),
                 pa.array(parts, pa.binary()), pa.ListArray.from_arrays(words, bits)],
                ["doc_id", "size", "key", "prefix", "parts", "odd"],
            )

    kinds = "doc_id long, size long, key long, prefix array<long>, parts binary, odd array<long>"
    return stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, kinds), "signatures")


def _enough(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether an overlap of two sets of sizes a and b reaches the similarity."""
    return (100 + percent) * overlap >= percent * (a + b)


def _may_link(x: str, y: str, percent: int) -> Column:
    """Length and position filters for two rows that share a prefix shingle."""
    c = lambda side, name: F.col(f"{side}.{name}")
    most = F.least(c(x, "at"), c(y, "at")) + 1 + F.least(c(x, "size") - c(x, "at") - 1, c(y, "size") - c(y, "at") - 1)
    return _enough(most, c(x, "size"), c(y, "size"), percent)


def _alike(x: str, y: str, percent: int) -> Column:
    """Bitmap filter: parts whose sizes are odd in one set only each hold a shingle that the other lacks."""
    c = lambda side, name: F.col(f"{side}.{name}")
    differ = sum(F.bit_count(c(x, "odd")[k].bitwiseXOR(c(y, "odd")[k])) for k in range(BINS // 64))
    return _enough((c(x, "size") + c(y, "size") - differ) / 2, c(x, "size"), c(y, "size"), percent)


def verify(pairs: DataFrame, signed: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those pairs (a, b) of documents that link: a suffix filter, then a comparison of whole texts."""

    @F.arrow_udf("long")
    def bound(a: pa.Array, b: pa.Array) -> pa.Array:
        least = np.minimum(*(np.frombuffer(b"".join(x.to_pylist()), np.uint8).reshape(-1, BINS) for x in (a, b)))
        return pa.array(np.where((least == FULL).any(1), 1 << 40, least.sum(1, dtype=np.int64)))

    @F.arrow_udf("boolean")
    def link(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(shingle_sets(a, width), shingle_sets(b, width)):
            overlap = len(np.intersect1d(x, y, assume_unique=True))
            out.append((100 + percent) * overlap >= percent * (len(x) + len(y)))
        return pa.array(out, pa.bool_())

    side = lambda name: signed.select(F.col("doc_id").alias(name), F.col("size").alias(f"{name}_size"), F.col("parts").alias(f"{name}_parts"))
    kept = pairs.join(side("a"), "a").join(side("b"), "b")
    kept = kept.where(_enough(bound("a_parts", "b_parts"), F.col("a_size"), F.col("b_size"), percent)).select("a", "b")
    kept = stored(kept, "pairs")
    texts = texts_of(docs, kept.select(F.explode(F.array("a", "b"))))
    first, second = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"{x}_text")) for x in "ab")
    return kept.join(first, "a").join(second, "b").where(link("a_text", "b_text")).select("a", "b")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``n_shingles`` and ``component_id``, the least doc_id it is linked to by any path.

    Words are runs of characters between ASCII white space, A-Z as a-z. A text with fewer than
    ``width`` words counts as one shingle; one without words is linked with nothing, null included.
    """
    signed = signatures(docs, width, percent)
    nodes = signed.where("size > 0").groupBy("size", "key").agg(F.min("doc_id").alias("doc_id"))
    rows = signed.join(nodes.select("doc_id"), "doc_id", "left_semi")
    rows = rows.select("doc_id", "size", F.posexplode("prefix").alias("at", "gram"))
    met = rows.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    shared = stored(rows.join(met, "gram"), "shared")

    pivot = lambda k: F.min(F.struct(F.xxhash64(F.lit(k), "doc_id"), "doc_id", "size", "at"))
    pivots = shared.groupBy("gram").agg(F.array(*map(pivot, range(PIVOTS))).alias("pivots"))
    ordered = lambda x, y: (F.least(F.col(x), F.col(y)).alias("a"), F.greatest(F.col(x), F.col(y)).alias("b"))
    stars = shared.join(pivots, "gram").select(F.struct("doc_id", "size", "at").alias("x"), F.explode(F.array_distinct("pivots")).alias("y"))
    stars = stars.where("x.doc_id <> y.doc_id").where(_may_link("x", "y", percent)).select(*ordered("x.doc_id", "y.doc_id"))
    stars = stored(stars.distinct(), "stars")
    links = stored(verify(stars, signed, docs, width, percent), "links")

    # What is left: pairs whose members the first links put in different groups. In each shingle the
    # largest group only meets the others, never itself.
    group = components(links)
    placed = shared.select("gram", "doc_id", "size", "at").join(group.toDF("doc_id", "group"), "doc_id", "left")
    placed = placed.withColumn("group", F.coalesce("group", "doc_id")).join(signed.select("doc_id", "odd"), "doc_id")
    placed = stored(placed, "placed")
    sizes = placed.groupBy("gram", "group").count().groupBy("gram").agg(F.max(F.struct("count", "group")).alias("top"), F.count("*").alias("groups"))
    split = placed.join(sizes.where("groups > 1"), "gram")
    others = split.where(F.col("group") != F.col("top.group")).alias("x")
    late = others.join(split.alias("y"), F.col("x.gram") == F.col("y.gram"))
    late = late.where((F.col("x.group") != F.col("y.group")) & _may_link("x", "y", percent) & _alike("x", "y", percent)).select(*ordered("x.doc_id", "y.doc_id"))
    late = late.distinct().join(stars, ["a", "b"], "left_anti")
    found = components(links.union(verify(late, signed, docs, width, percent)))

    named = nodes.select("size", "key", "doc_id").join(found.toDF("doc_id", "component"), "doc_id", "left")
    named = named.select("size", "key", F.coalesce("component", "doc_id").alias("component"))
    return signed.select("doc_id", "size", "key").join(named, ["size", "key"], "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
