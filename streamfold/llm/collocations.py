"""Phrases whose words occur together far more often than apart.

Much of a large corpus repeats, so its words are not counted text by text. Each text is cut by
prefix-free parsing: wherever the hash of two neighbouring words falls on a rare value, a chunk
ends and the next one begins. The two words belong to both chunks. As the words alone decide where
a cut falls, equal passages give equal chunks wherever they stand, and a dictionary of the distinct
chunks with their frequencies replaces the corpus. Phrases are counted inside the dictionary, times
those frequencies. A phrase that lies in the words shared by two chunks counts only in the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.lookup import stored
from streamfold.llm.words import LOWER, hash_words, shingles, text_blocks, text_bytes

SHARED = 2  # words that neighbouring chunks share; phrases may have one more
SPACING = 32  # words in a chunk, on average
GROUP_BYTES = 12 << 20  # dictionary text whose phrases are added up together in a task
ROWS = 1 << 17  # rows a task passes on at a time

BREAK = np.zeros(256, dtype=bool)  # ends a piece, which no phrase crosses
BREAK[[10, 11, 12, 13, *b".,;:!?"]] = True
BETWEEN = BREAK.copy()
BETWEEN[[9, 32]] = True


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a block of texts begin and end (exclusive)."""
    inside = ~BETWEEN[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def cut_out(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The parts of a byte array between some bounds, as strings; parts may overlap."""
    sizes = ends - begins
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    place = np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(raw[place]))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of texts; ``final`` marks the last chunk of a text, which shares no words with a next one."""
    for batch in batches:
        for row, raw, offsets in text_blocks(batch["text"]):
            raw = LOWER[raw]
            begins, ends = word_bounds(raw, offsets)
            if not len(begins):
                continue
            text = np.searchsorted(offsets, begins, "right") - 1
            opens = np.diff(text, prepend=-1) > 0
            cut = opens.copy()
            if len(begins) > 1:
                pairs = shingles(hash_words(raw, offsets, BETWEEN)[0], SHARED)
                cut[:-1] |= (pairs % np.uint64(SPACING) == 0) & ~opens[1:]
            cuts = np.flatnonzero(cut)
            after = np.append(cuts[1:], len(begins))
            final = np.append(opens[cuts[1:]], True)
            last = np.where(final, after - 1, np.minimum(after + SHARED, len(begins)) - 1)
            yield pa.RecordBatch.from_pydict({
                "lang": batch["lang"].take(pa.array(row + text[cuts])),
                "chunk": cut_out(raw, begins[cuts], ends[last]).cast(pa.string()),
                "final": final,
            })


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the sum of each one's counts, and which of them each entry has."""
    order = np.argsort(keys)
    new = np.diff(keys[order], prepend=-1) > 0
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    begins = np.flatnonzero(new)
    return keys[order][begins], np.add.reduceat(counts[order], begins), which


def _phrases(chunks: pa.Table) -> Iterator[pa.RecordBatch]:
    """Rows (head, tail, n) that add up to the counts of all phrases of up to three words.

    Each place gives its pair of words as head and the third as tail, null if the piece ends
    before. Single words are heads without a tail, and an empty head counts all words. Heads begin
    with the language and a tab. Rows are in alphabetical order, in which they compress best.
    """
    chunks = chunks.combine_chunks()
    raw, offsets = text_bytes(chunks["chunk"].chunk(0))
    begins, ends = word_bounds(raw, offsets)
    letters = np.concatenate([[0], np.cumsum(ends - begins)])
    words = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(letters), pa.py_buffer(raw[~BETWEEN[raw]])).dictionary_encode()
    order = pc.sort_indices(words.dictionary)
    known, size = words.dictionary.take(order), len(order) + 1
    rank = np.empty(len(order), np.int64)
    rank[order.to_numpy()] = np.arange(1, size)
    ids = rank[words.indices.to_numpy()]
    chunk = np.searchsorted(offsets, begins, "right") - 1
    piece = np.searchsorted(np.flatnonzero(BREAK[raw]), begins)
    joined = np.append((piece[1:] == piece[:-1]) & (chunk[1:] == chunk[:-1]), False)
    second = np.where(joined, np.append(ids[1:], 0), 0)
    third = np.where(joined, np.append(second[1:], 0), 0)
    # Places in the words shared with the next chunk are left to that one.
    left = np.searchsorted(chunk, np.arange(len(offsets) - 1), "right")[chunk] - np.arange(len(ids))
    own = chunks["final"].to_numpy()[chunk] | (left > SHARED)
    langs = chunks["lang"].combine_chunks().dictionary_encode()
    lang, n = langs.indices.to_numpy().astype(np.int64)[chunk[own]], chunks["n"].to_numpy()[chunk[own]]
    ids, second, third = ids[own], second[own], third[own]
    del words, letters, begins, ends, chunk, piece, joined, left, own

    pairs, pair_counts, pair = _totals((lang * size + ids) * size + second, n)
    runs, run_counts, _ = _totals(pair * size + third, n)
    del lang, n, ids, second, third, pair
    singles, single_counts, _ = _totals(pairs // size, pair_counts)
    totals, total_counts, _ = _totals(singles // size, single_counts)
    whole = pairs[runs // size] % size > 0  # the others are words that end a piece, counted as single words
    heads = np.concatenate([pairs[runs[whole] // size], singles * size, totals * size * size])
    tails = np.concatenate([runs[whole] % size, np.zeros(len(singles) + len(totals), np.int64)])
    counts = np.concatenate([run_counts[whole], single_counts, total_counts])

    word = lambda codes, values=known: values.take(pa.array(codes - 1, mask=codes == 0))
    text = lambda value: pa.scalar(value, pa.large_string())
    following = pc.binary_join_element_wise(text(""), known, text(" "))
    opening = pc.binary_join_element_wise(langs.dictionary.cast(pa.large_string()), text(""), text("\t"))
    for at in range(0, len(heads), ROWS):
        head, tail = heads[at : at + ROWS], tails[at : at + ROWS]
        parts = [opening.take(pa.array(head // size // size)), word(head // size % size), word(head % size, following)]
        yield pa.RecordBatch.from_pydict({
            "head": pc.binary_join_element_wise(*(part.fill_null("") for part in parts), text("")).cast(pa.string()),
            "tail": word(tail).cast(pa.string()),
            "n": counts[at : at + ROWS],
        })


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["chunk"].nbytes
        if size > GROUP_BYTES:
            yield from _phrases(pa.Table.from_batches(held))
            held, size = [], 0
    if size:
        yield from _phrases(pa.Table.from_batches(held))
    pa.default_memory_pool().release_unused()


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, n) for all phrases of one to three words that occur ``least`` times or more.

    The row with an empty phrase counts all words of a language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_chunks, "lang string, chunk string, final boolean")
    dictionary = chunks.groupBy("lang", "chunk", "final").agg(F.count("*").alias("n"))
    runs = dictionary.mapInArrow(_count, "head string, tail string, n long").repartition("head")
    # With the column ``tails`` both sums read the same columns, so Spark shuffles them once.
    heads = runs.groupBy("head").agg(F.sum("n").alias("n"), F.count("tail").alias("tails"))
    heads = heads.where((F.col("n") >= least) | F.col("head").endswith("\t")).select("head", "n", "tails")
    longer = runs.groupBy("head", "tail").agg(F.sum(F.when(F.col("tail").isNotNull(), F.col("n"))).alias("n"))
    longer = longer.where(F.col("n") >= least).select(F.concat_ws(" ", "head", "tail").alias("head"), "n", F.lit(0).cast("long"))
    phrase = F.substring_index("head", "\t", -1)
    lang = F.expr("left(head, length(head) - length(substring_index(head, '\t', -1)) - 1)")
    return stored(heads.union(longer).select(lang.alias("lang"), phrase.alias("phrase"), "n", "tails"), "phrase-counts").drop("tails")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000, covered: int = 50) -> DataFrame:
    """The phrases of two or three words that hold together best: the first ``most`` of each language.

    Words are runs of characters other than spaces and tabs, with A-Z as a-z; phrases do not cross
    line ends or the signs . , ; : ! ? and must occur ``least`` times. A phrase of a occurrences is
    cut in two at its weakest place; with l and r occurrences of the parts, its score is a * a / (l * r)
    in whole millionths. Phrases are left out if a longer one that holds them has ``covered`` percent
    of their occurrences. Equal scores rank by a, then by the phrase's bytes. Documents with a null
    lang count as "und"; null and empty texts add nothing, and repeated rows count each time.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    counts = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    candidates = counts.where(F.size(words) > 1).withColumnRenamed("n", "a").withColumn("words", words)
    part = lambda begin, size: F.array_join(F.slice("words", begin, size), " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("words")).alias("right"))
    cuts = cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("1000000 * cast(a as decimal(15)) * cast(a as decimal(15)) div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where(F.size("words") > 2).select("lang", F.explode(F.array(part(F.lit(1), F.lit(2)), part(F.lit(2), F.lit(2)))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    free = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = free.withColumn("rank", rank).where(F.col("rank") <= most)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
