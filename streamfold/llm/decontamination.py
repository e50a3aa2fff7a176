"""Find passages of benchmark items in training texts, also where words were changed.

Neighbouring pairs of words are the seeds. A passage that repeats enough of an item keeps a known
number of its pairs, whatever words were changed, dropped or inserted. So an item's most frequent
pairs need no search: enough hits remain among its rare ones. Around the hits, Smith-Waterman
alignment of the words scores how much of the item a passage repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamfold.llm.lookup import BITS, bitmap, is_set, texts_of
from streamfold.llm.words import hash_words, shingles, text_blocks

SEED = 2  # words in a seed
LEAST = 0.5  # share of an item's words that a passage must repeat, less its changes
LEAST_WORDS = 3  # and so many words at least


def seeds(rows: DataFrame, key: str, wanted: Broadcast[np.ndarray] | None = None) -> DataFrame:
    """(key, seed, at): every run of words of every text, with the place of its first word.

    With a bitmap of wanted seeds the others stay out, but for a few.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            for row, raw, offsets in text_blocks(batch["text"]):
                words, begins = hash_words(raw, offsets)
                if len(words) < SEED:
                    continue
                found = shingles(words, SEED)
                owner = np.repeat(np.arange(len(begins) - 1), np.diff(begins))
                inside = owner[: len(found)] == owner[len(owner) - len(found) :]
                if wanted:
                    inside &= is_set(wanted.value, (found % np.uint64(BITS)).astype(np.int64))
                at = np.arange(len(found)) - begins[owner[: len(found)]]
                yield pa.RecordBatch.from_pydict({
                    key: keys[row + owner[: len(found)][inside]], "seed": found[inside].view(np.int64), "at": at[inside]})

    return rows.where(f"{key} is not null").select(F.col(key).cast("long"), "text").mapInArrow(cut, f"{key} long, seed long, at long")


def shared_seeds(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The seeds of documents that are among some known ones, and few others.

    The worker that cuts a text also drops what is not known: a second Python step in the same
    task would start a second worker, which keeps its memory.
    """
    return seeds(docs, "doc_id", bitmap(known, F.pmod("seed", F.lit(BITS))))


def align(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of words b within a: (score, first word, end). Match 1, change or gap -1."""
    best, end = 0, 0
    before = np.zeros(len(a) + 1, np.int64)
    begin = np.arange(len(a) + 1)  # where the alignment that ends here begins
    steps = np.arange(len(a) + 1)
    first = 0
    for word in b:
        change = before[:-1] + np.where(a == word, 1, -1)
        skip = before[1:] - 1
        row = np.concatenate([[0], np.maximum(np.maximum(change, skip), 0)])
        start = np.concatenate([[0], np.where(row[1:] == 0, steps[1:], np.where(change >= skip, begin[:-1], begin[1:]))])
        # Gaps in b: a running maximum of score plus position gives each cell its best cell to the left.
        lead = np.maximum.accumulate(row + steps)
        source = np.maximum.accumulate(np.where(row + steps == lead, steps, 0))
        gap = lead - steps
        begin = np.where(gap > row, start[source], start)
        before = np.maximum(row, gap)
        top = int(before.argmax())
        if before[top] > best:
            best, end, first = int(before[top]), top, int(begin[top])
    return best, first, end


def find_passages(docs: DataFrame, items: DataFrame, least: float = LEAST) -> DataFrame:
    """Every place that may repeat an item: doc_id, item_id, need, start, end (in words).

    ``need`` is the alignment score that counts as a leak. An alignment with that score has at most
    ``need`` less than its matches as edits, so it keeps at least need - 1 of the item's pairs, and
    its diagonals lie within length - need of each other. A third of those pairs must be hit; as many
    of the item's most frequent pairs as are left over stay out of the search.
    """
    known = seeds(items, "item_id").checkpoint()
    hits = shared_seeds(docs, known).checkpoint()
    length = F.col("length")
    need = F.greatest(F.ceil(length * least - 1e-9), F.lit(LEAST_WORDS)).cast("long")
    sizes = known.groupBy("item_id").agg((F.max("at") + SEED).alias("length")).withColumn("need", need)
    sizes = sizes.where("need <= length").withColumn("hits", F.floor((F.col("need") - 1) / 3) + 1)
    common = Window.partitionBy("item_id").orderBy(F.desc_nulls_last("n"), "at")
    rare = (
        known.join(hits.groupBy("seed").agg(F.count("*").alias("n")), "seed").join(sizes, "item_id")
        .withColumn("nth", F.row_number().over(common)).where("nth > need - 1 - hits")
        .select("item_id", "seed", F.col("at").alias("place"), "length", "need", "hits")
    )
    slack = length - F.col("need")
    run = Window.partitionBy("doc_id", "item_id").orderBy("shift")
    new = F.coalesce(F.col("shift") - F.lag("shift").over(run) > slack, F.lit(True))
    return (
        hits.join(rare, "seed").withColumn("shift", F.col("at") - F.col("place"))
        .withColumn("new", new.cast("int")).withColumn("nth", F.sum("new").over(run))
        .groupBy("doc_id", "item_id", "nth", "length", "need", "hits")
        .agg(F.min("shift").alias("low"), F.max("shift").alias("high"), F.count("*").alias("n"))
        .where("n >= hits")
        .select("doc_id", "item_id", "need", F.greatest(F.col("low") - slack, F.lit(0)).alias("start"),
                (F.col("high") + length + slack).alias("end"))
    )


def find_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST) -> DataFrame:
    """One row for each document and benchmark item it repeats: doc_id, item_id, score, start, end.

    ``score`` is the best alignment score over the item's number of words (1: word for word);
    start and end are word places in the document. Of equal scores the last place counts. At least
    three words must be repeated, so shorter items, empty and null texts never match. Items are a
    table (item_id, text) of any size.
    """
    passages = find_passages(docs, items, least).checkpoint()

    @F.arrow_udf("score double, start long, end long")
    def compare(text: pa.Array, item: pa.Array, need: pa.Array, start: pa.Array, end: pa.Array) -> pa.Array:
        out, last, whole = [], None, None
        for x, y, enough, a, b in zip(text, item, need.to_pylist(), start.to_pylist(), end.to_pylist()):
            if whole is None or x != last:  # passages of one document mostly follow each other
                last, whole = x, _words(x)
            words, passage = _words(y), whole[a:b]
            found = None
            if np.isin(words, passage).sum() >= enough:  # no alignment scores more than this
                best, first, stop = align(passage, words)
                if best >= enough:
                    found = {"score": best / len(words), "start": a + first, "end": a + stop}
            out.append(found)
        return pa.array(out, pa.struct([("score", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    found = (
        passages.join(texts_of(docs, passages.select("doc_id")), "doc_id")
        .join(items.select("item_id", F.col("text").alias("item")), "item_id")
        .select("doc_id", "item_id", compare("text", "item", "need", "start", "end").alias("x"))
        .where("x is not null")
    )
    best = found.groupBy("doc_id", "item_id").agg(F.max("x").alias("x"))
    return best.select("doc_id", "item_id", "x.*")


def _words(text: pa.Scalar) -> np.ndarray:
    """Hashes of one text's words."""
    return hash_words(*next(text_blocks(pa.array([text.as_py()], pa.large_string())))[1:])[0]


def remove_leaks(docs: DataFrame, items: DataFrame, least: float = LEAST) -> DataFrame:
    """The documents that repeat no benchmark item, with all their columns; null and empty texts stay."""
    return docs.join(find_leaks(docs, items, least).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)
