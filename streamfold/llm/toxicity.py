"""Score texts for toxicity with a weighted lexicon.

Texts are folded first: case, accents' look-alike letters from other scripts and digits used as
letters all become plain letters, and other signs become word ends. One Aho-Corasick automaton
then finds every lexicon entry at a word start in a single pass. Phrases in which such a word is
harmless are entries too and cancel all hits inside them. The summed weights are set against the
text's length and turned into a probability.

The lexicon starts from common English insults, as whole words with their usual endings, and grows
with words and word beginnings that mark toxic texts in labelled examples, in any language.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.words import hash_words, shingles, text_blocks

INSULTS = (
    "idiot moron imbecile stupid dumbass loser pathetic worthless disgusting scum trash clown "
    "filth vermin bastard bitch asshole shithead fucker cunt whore retard"
).split()
ENDINGS = ("", "s", "es", "ed", "ic", "ish", "y")  # with which an insult is still one
HARMLESS = (  # also with a final s
    "trash can", "trash bin", "trash bag", "trash collection", "clown fish", "circus clown", "worthless check",
)

# Letters of other scripts that look like Latin ones, and digits and signs written for letters.
LOOKS = "аaеeоoрpсcуyхxіiјjѕsԁdһhкkмmтtвbнhαaεeοoρpιiκkνvτtυuχx"
DIGITS = "0o1i3e4a5s7t@a$s"
_FOLD = {ord(a): b for a, b in zip((LOOKS + DIGITS)[::2], (LOOKS + DIGITS)[1::2])}
_FOLD |= dict.fromkeys([0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF])  # invisible: dropped
_FOLD |= {c: " " for c in range(128) if chr(c) not in "abcdefghijklmnopqrstuvwxyz013457@$"}
_NUMBER = re.compile(r"(?<!\w)[\d.,:/$@-]+(?!\w)")
_GAPS = re.compile(r"  +")

MIN_TEXTS, MIN_WEIGHT, PREFIX = 12, 3.0, range(4, 13)


class Lexicon(NamedTuple):
    """Entries with weights, and the coefficients that turn summed weights into a probability.

    An entry that ends in a space is a whole word, any other the beginning of words.
    """

    weights: dict[str, float]
    curve: tuple[float, ...]


def fold(text: str) -> str:
    """Plain letters, words parted by single spaces, one space at either end."""
    return " " + _GAPS.sub(" ", _NUMBER.sub(" ", text.lower()).translate(_FOLD)) + " "


@lru_cache(maxsize=2)
def _automaton(entries: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in (*entries, *((phrase + end, None) for phrase in HARMLESS for end in (" ", "s "))):
        automaton.add_word(" " + term, (len(term), weight))
    automaton.make_automaton()
    return automaton


def weigh(text: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Summed weights of the entries in a text, and its number of words."""
    plain = fold(text)
    hits: dict[int, tuple[int, float]] = {}
    excused: list[tuple[int, int]] = []
    for end, (size, weight) in automaton.iter(plain):
        if weight is None:
            excused.append((end - size, end))
        else:
            hits[end - size] = max(hits.get(end - size, (0, 0.0)), (size, weight))  # the longest at a word counts
    for first, end in excused:
        for at in range(first, end):
            hits.pop(at, None)
    return sum(weight for _, weight in hits.values()), plain.count(" ") - 1


def _features(total: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(total)), np.log1p(total), np.log1p(total / np.sqrt(words + 1.0))], 1)


def score(text: str, lexicon: Lexicon) -> Column:
    """Probability (0 to 1) that a text column's texts are toxic; null and empty texts count as clean."""
    entries, curve = tuple(lexicon.weights.items()), np.array(lexicon.curve)

    @F.arrow_udf("double")
    def probability(column: pa.Array) -> pa.Array:
        automaton = _automaton(entries)
        found = np.array([weigh(x.as_py() or "", automaton) for x in column], float).reshape(-1, 2)
        return pa.array(1 / (1 + np.exp(-_features(*found.T) @ curve)))

    return probability(F.col(text))


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words and word beginnings of toxic and of clean texts in each batch."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = {w + " " for w in fold(text.as_py() or "").split()}
            counts[toxic].update({w[:k] for w in words for k in PREFIX if k <= len(w)})
        terms = [t for t, n in counts[1].items()]
        yield pa.RecordBatch.from_pydict({
            "term": terms,
            "toxic": pa.array([counts[1][t] for t in terms], pa.int64()),
            "clean": pa.array([counts[0][t] for t in terms], pa.int64()),
        })


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add a number that near copies of a text mostly share: the least hash of its word runs."""
    for batch in batches:
        least = []
        for _, raw, offsets in text_blocks(batch["text"]):
            words, begins = hash_words(raw, offsets)
            least += [int(shingles(words[a:b], 4).min(initial=2**64 - 1) >> np.uint64(1)) for a, b in zip(begins, begins[1:])]
        yield batch.append_column("copy", pa.array(least, pa.int64()))


def learn(labelled: DataFrame) -> Lexicon:
    """Learn entries, weights and the probability curve from columns text and toxic (0 or 1).

    The labelled texts should be a bounded sample; one of each group of near copies counts.
    Without both classes the insults keep even weights.
    """
    plain = {word + end + " ": 5.0 for word in INSULTS for end in ENDINGS}
    chosen = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int"))
    chosen = chosen.mapInArrow(_group, "text string, toxic int, copy long").dropDuplicates(["copy"]).drop("copy").checkpoint()
    classes = {r[0]: r[1] for r in chosen.groupBy("toxic").count().collect()}
    if len(classes) < 2:
        return Lexicon(plain, (-4.0, 2.0, 1.0))
    counted = chosen.mapInArrow(_terms, "term string, toxic long, clean long").groupBy("term")
    weight = F.log((F.col("toxic") + 0.5) / (classes[1] + 1)) - F.log((F.col("clean") + 0.5) / (classes[0] + 1))
    marked = counted.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("weight", weight)
    # A bounded sample holds few terms that often.
    rows = {r.term: r for r in marked.where((F.col("toxic") >= MIN_TEXTS) & (F.col("weight") >= MIN_WEIGHT)).collect()}
    weights = dict(plain)
    for term in rows:
        if term[:-1] in rows:
            continue  # a shorter beginning says as much
        while longer := next((t for t in rows if len(t) == len(term) + 1 and t[:-1] == term and rows[t].toxic >= 0.95 * rows[term].toxic), None):
            term = longer
        weights[term] = rows[term].weight
    entries = tuple(weights.items())

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [weigh(x.as_py() or "", _automaton(entries)) for x in batch["text"]]
            yield pa.RecordBatch.from_pydict({"total": [float(a) for a, _ in pairs], "words": [b for _, b in pairs], "toxic": batch["toxic"]})

    data = chosen.mapInArrow(found, "total double, words long, toxic int").toPandas()  # three numbers for each sampled text
    return Lexicon(weights, tuple(fit_logistic(_features(data.total.to_numpy(), data.words.to_numpy()), data.toxic.to_numpy())))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Logistic regression by Newton's method, both classes weighing the same."""
    w = np.zeros(x.shape[1])
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (balance * (y - p)) - ridge * w
        w += np.linalg.solve((x * (balance * p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), slope)
    return w
