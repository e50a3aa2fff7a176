"""Byte-level BPE encoding and decoding of text columns.

The encoder reads a tokenizer file (vocabulary, ordered merges, special tokens) and gives the
ids the tokenizers library gives. Each worker encodes the distinct words of a batch together,
with an index from each symbol pair to all its positions among those words: the lowest active
rank is applied at every position on its list, and only the lists of neighbouring pairs change.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator, Set
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

# How byte-level BPE cuts text into words before merging: contractions, then runs of letters,
# digits or other signs with one leading space, then white space.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SHIFT = 24  # a pair of ids as one number
CACHED_WORDS = 300_000  # encoded words a worker keeps between batches
BATCH_BYTES = 2 << 20  # bytes of text a worker encodes at a time, unless one text is longer


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Of overlapping pairs of one symbol, as in a run of it, those taken from the left."""
    kept, taken = [], -1
    for start, right in zip(at.tolist(), after[at].tolist()):
        if start != taken:
            kept.append(start)
            taken = right
    return np.array(kept)


class PairIndexEncoder:
    """Encode and decode with the vocabulary and merges of one tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        vocabulary: dict[str, int] = spec["model"]["vocab"]
        letters = byte_letters()
        self.byte_ids = np.array([vocabulary[x] for x in letters])
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = [(vocabulary[a], vocabulary[b]) for a, b in merges]  # by rank
        self.merged = [vocabulary[a + b] for a, b in merges]
        keys = np.array([(a << SHIFT) + b for a, b in self.pairs])
        self.key_ranks = np.argsort(keys)
        self.pair_keys = keys[self.key_ranks]
        self.pair_keys, self.key_ranks = np.append(self.pair_keys, 1 << 62), np.append(self.key_ranks, -1)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(WORD_PATTERN)
        value = {x: b for b, x in enumerate(letters)}
        spelt = {i: bytes(value[x] for x in token) for token, i in vocabulary.items()}
        spelt |= {i: token.encode() for token, i in self.special.items()}
        self.token_bytes = pa.array([spelt.get(i, b"") for i in range(max(spelt) + 1)], pa.large_binary())
        self.known = {s: np.int32(i).tobytes() for s, i in self.special.items()}  # encoded words

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Merge the symbols of all given words at once; the ids come as packed 32-bit numbers."""
        raw = ["".join(words[k : k + 4096]).encode() for k in range(0, len(words), 4096)]
        sizes = np.fromiter((len(w.encode()) for w in words), np.int64, len(words))
        ends = np.cumsum(sizes + 1)
        flat = np.full(int(ends[-1]) if len(words) else 0, -1, np.int64)  # -1: no pair reaches across words
        inside = np.ones(len(flat), bool)
        inside[ends - 1] = False
        flat[inside] = self.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        ids, size = flat, len(flat)
        after, before = np.arange(1, size + 1), np.arange(-1, size - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(pairs: np.ndarray, starts: np.ndarray) -> None:
            """Add positions to the lists of the pairs that stand there, if a merge joins them."""
            found = np.searchsorted(self.pair_keys, pairs)
            known = self.pair_keys[found] == pairs
            ranks, starts = self.key_ranks[found[known]], starts[known]
            order = np.argsort(ranks, kind="stable")
            ranks, starts = ranks[order], starts[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(starts)]
            for rank, a, b in zip(ranks[cuts[:-1]].tolist() if len(starts) else (), cuts, cuts[1:]):
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(starts[a:b])

        note((flat[:-1] << SHIFT) + flat[1:], np.arange(max(size - 1, 0)))
        while active:
            rank = heapq.heappop(active)
            (first, second), new = self.pairs[rank], self.merged[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            at = at[(ids[at] == first) & (ids[after[at]] == second)]  # else an earlier merge took a symbol
            if first == second and len(at) > 1:
                at = every_other(at, after)
            if not len(at):
                continue
            right = after[at]
            far = after[right]
            ids[at], ids[right] = new, -2
            after[at], before[far] = far, at
            near = before[at]
            note(np.concatenate([(ids[near] << SHIFT) + new, (new << SHIFT) + ids[far]]), np.concatenate([near, at]))
        flat = ids.astype(np.int32)
        kept = flat >= 0
        cuts = (np.concatenate([[0], np.cumsum(kept)[ends - 1]]) * 4).tolist() if len(words) else []
        packed = flat[kept].tobytes()
        return [packed[a:b] for a, b in zip(cuts, cuts[1:])]

    def split_words(self, text: str) -> list[str]:
        """The words of a text; special tokens are words of their own."""
        if not self.split or not self.split.search(text):
            return self.words.findall(text)
        parts = enumerate(self.split.split(text))
        return [x for k, part in parts for x in ([part] if k % 2 else self.words.findall(part))]

    def learn(self, needed: Set[str]) -> None:
        """Encode all words that are not known yet, together."""
        missing = needed - self.known.keys()
        if len(self.known) + len(missing) > CACHED_WORDS:
            self.known = {s: np.int32(i).tobytes() for s, i in self.special.items()}
            missing = needed - self.known.keys()
        words = list(missing)
        self.known.update(zip(words, self.merge_words(words)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit numbers."""
        kept: dict[str, str] = {}  # one object for each distinct word, however often it stands there
        words = [[kept.setdefault(word, word) for word in self.split_words(text)] for text in texts]
        self.learn(kept.keys())
        return [b"".join(map(self.known.__getitem__, found)) for found in words]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids; bytes that form no character become U+FFFD."""
        # The bytes of all tokens lie one after the other, so a text is where its tokens begin and end.
        tokens = self.token_bytes.take(ids.flatten())
        ends = np.cumsum([0, *pc.list_value_length(ids).fill_null(0).to_pylist()])
        _, places, data = tokens.buffers()
        offsets = np.frombuffer(places, np.int64)[ends] if len(tokens) else np.zeros(len(ids) + 1, np.int64)
        found = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(offsets), data])
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array((x.as_py().decode("utf-8", "replace") for x in found), pa.string())


@lru_cache(maxsize=2)
def _encoder(content: str) -> PairIndexEncoder:
    return PairIndexEncoder(content)


def read_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Send a tokenizer file (a few megabytes, whatever the corpus) to every executor."""
    return spark.sparkContext.broadcast(spark.read.text(path, wholetext=True).first()[0])


def encode(texts: str, tokenizer: Broadcast[str]) -> Column:
    """Token ids (``array<int>``) of a text column; a null text counts as empty.

    A special token written out in a text becomes that token's id, as the tokenizers library
    does by default. No special token is added.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _encoder(tokenizer.value)
        for texts in cut(columns, BATCH_BYTES):
            yield encoded(texts, coder)

    return ids(F.col(texts))


def encoded(texts: pa.Array, coder: PairIndexEncoder) -> pa.ListArray:
    """Ids of some texts."""
    packed = coder.encode(texts.to_pylist())
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def round_trip(texts: str, tokenizer: Broadcast[str]) -> Column:
    """Token ids of a text column and the text they decode to, as ``struct<ids, decoded>`` from one pass."""

    @F.arrow_udf(StructType().add("ids", ArrayType(IntegerType())).add("decoded", StringType()))
    def both(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _encoder(tokenizer.value)
        for texts in cut(columns, BATCH_BYTES):
            ids = encoded(texts, coder)
            yield pa.StructArray.from_arrays([ids, coder.decode(ids)], ["ids", "decoded"])

    return both(F.col(texts))


def decode(ids: str, tokenizer: Broadcast[str]) -> Column:
    """The text of a column of token ids, special tokens included; null ids give an empty text."""

    @F.arrow_udf(StringType())
    def text(column: pa.Array) -> pa.Array:
        return _encoder(tokenizer.value).decode(column)

    return text(F.col(ids))


def cut(columns: Iterator[pa.Array], size: int) -> Iterator[pa.Array]:
    """Slices of text columns of about ``size`` bytes, one text at least; null texts are empty.

    A worker returns each slice before it works on the next, so it holds the results of one only.
    """
    for column in columns:
        column = column.fill_null("")
        ends = pc.cumulative_sum(pc.binary_length(column).cast(pa.int64())).to_numpy()
        row = 0
        while row < len(column):
            begin = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, begin + size, "right")))
            yield column.slice(row, stop - row)
            row = stop


def token_digests(docs: DataFrame, tokenizer: Broadcast[str]) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text they decode to."""
    coded = docs.select("doc_id", round_trip("text", tokenizer).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("coded.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )
