"""Identify languages with a string kernel and kernel ridge regression.

The kernel compares which letter sequences of one, two and three bytes two texts hold, each
length normalised and then summed (a blended spectrum). A few hundred landmark texts stand for
the kernel (Nyström); one ridge regression for each language sets weights on them. As the kernel
is a matrix product, landmarks and weights fold into one matrix that scores whole batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.llm.words import text_blocks

SPANS = (0, 256, 4352, 16640)  # where the features of each sequence length begin and end
PASSAGE = 1024  # bytes that are compared at a time
BLOCK = 1024  # passages scored at a time
LANDMARKS = 300
RIDGE = 0.1
UNKNOWN = "und"

# Letters count in lower case; ASCII signs, digits and white space all part words.
_LETTER = np.full(256, 32, np.uint8)
_LETTER[128:] = np.arange(128, 256)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)


class Model(NamedTuple):
    """Languages and, for each sequence, its weight for each language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def presence(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Cut texts into equal passages; give blocks of (text, share of that text, row of 0 and 1) for each.

    A row says which sequences a passage holds. Long texts hold nearly all sequences somewhere,
    so whole texts would look alike.
    """
    for row, raw, ends in text_blocks(column):
        size = np.diff(ends)
        count = np.maximum(-(-size // PASSAGE), 1)
        text = np.repeat(np.arange(len(size)), count)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
        offsets = np.append(ends[text] + nth * size[text] // count[text], ends[-1])
        for k in range(0, len(text), BLOCK):
            part = offsets[k : k + BLOCK + 1]
            own = text[k : k + BLOCK]
            yield row + own, 1 / count[own], sequences(raw[part[0] : part[-1]], part - part[0])


def sequences(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row for each passage of some bytes: which sequences it holds (0 or 1)."""
    letters = _LETTER[raw].astype(np.uint32)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(offsets)) * SPANS[-1]
    found = np.zeros((len(offsets) - 1) * SPANS[-1], np.uint8)
    code = letters
    for n in range(3):
        if n:
            code = code[:-1] * np.uint32(257) + letters[n:]
        width = SPANS[n + 1] - SPANS[n]
        slot = (code * np.uint32(2654435761) >> np.uint32(12)) % width if n else code
        inside = owner[: len(code)] == owner[n:] if n else slice(None)
        found[owner[: len(code)][inside] + SPANS[n] + slot[inside]] = 1
    return found.reshape(-1, SPANS[-1])


def normalised(found: np.ndarray) -> np.ndarray:
    """Scale rows so that their inner products are kernel values between 0 and 1."""
    out = found.astype(np.float32)
    for a, b in zip(SPANS, SPANS[1:]):
        out[:, a:b] /= np.sqrt(np.maximum(out[:, a:b].sum(1, keepdims=True), 1) * (len(SPANS) - 1))
    return out


def learn(labelled: DataFrame) -> Model:
    """Learn from columns text and lang of a bounded sample; rows without either are left out.

    Every passage counts by its share of its text. The passages of each language are summed up in
    one task; only the landmarks and a landmark-by-landmark matrix for each language reach the driver.
    """
    rows = labelled.where("lang is not null and text is not null").select("text", "lang").checkpoint()

    def middle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                found = np.concatenate([x for _, _, x in presence(pa.array([text.as_py()]))])
                yield pa.RecordBatch.from_pydict({"bits": [np.packbits(found[len(found) // 2]).tobytes()]})

    chosen = rows.select("text").orderBy(F.xxhash64("text"), "text").limit(LANDMARKS)
    bits = b"".join(sorted(r.bits for r in chosen.mapInArrow(middle, "bits binary").collect()))
    if not bits:
        return Model((), np.zeros((SPANS[-1], 0), np.float32))
    landmarks = lambda: normalised(np.unpackbits(np.frombuffer(bits, np.uint8)).reshape(-1, SPANS[-1]))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, sums = landmarks(), {}
        for batch in batches:
            names = np.array(batch["lang"].to_pylist(), object)
            for texts, share, found in presence(batch["text"]):
                near = (normalised(found) @ marks.T).astype(float)
                for name in set(names[texts]):
                    own = names[texts] == name
                    part = np.vstack([(near[own] * share[own, None]).T @ near[own], share[own] @ near[own]])
                    sums[name] = sums.get(name, 0) + part
        for name, total in sums.items():
            yield pa.RecordBatch.from_pydict({"lang": [name], "sums": [total.tobytes()]})

    texts = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}  # one row for each language
    sums = {r.lang: np.frombuffer(r.sums).reshape(-1, len(bits) * 8 // SPANS[-1])
            for r in rows.repartition("lang").mapInArrow(summed, "lang string, sums binary").collect()}
    languages, marks = tuple(sorted(texts)), landmarks()
    own, every = (marks @ marks.T).astype(float), sum(sums.values())
    coefficients = []
    for name in languages:
        # Both sides of each regression weigh the same, however rare the language is.
        share = texts[name] / sum(texts.values())
        inside, outside = sums[name] * 0.5 / share, (every - sums[name]) * 0.5 / max(1 - share, 1e-9)
        left = inside[:-1] + outside[:-1] + RIDGE * own + 1e-6 * np.eye(len(own))
        coefficients.append(np.linalg.solve(left, inside[-1] - outside[-1]))
    return Model(languages, (marks.T @ np.array(coefficients).T).astype(np.float32))


def identify(text: str, model: Model) -> Column:
    """Struct (lang, score) for a text column; ``und`` with score 0 for null or letterless texts.

    Of languages that fit equally well the first by name counts.
    """

    @F.arrow_udf("lang string, score double")
    def best(column: pa.Array) -> pa.Array:
        margins = np.zeros((len(column), len(model.languages)))
        for texts, share, found in presence(column):
            np.add.at(margins, texts, np.clip(normalised(found) @ model.weights, -1, 1) * share[:, None])
        odds = np.exp(4 * (margins - margins.max(1, keepdims=True)))
        first = margins.argmax(1)
        names = pa.array(np.array(model.languages, object)[first], pa.string())
        return pa.StructArray.from_arrays([names, pa.array((1 / odds.sum(1)).astype(float))], ["lang", "score"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), best(F.col(text))).otherwise(none)
