"""Keep or reject documents by a table of thresholds over counts taken from their whole text.

Everything is a column expression: the counts are one projection, and the table of rules is
compiled into one more. No user function runs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8  # words in a window that counts as a repeat when found again

# Frequent function words of English, French, German and Spanish. Running text holds several.
STOP_WORDS = (
    "the of and to in is that it for was are with be this as on have not "
    "de la le et les des un une est que dans pour du en qui "
    "der die und das den von zu mit sich ist nicht ein eine dem "
    "el y los del las se por con para una lo"
).split()


STOPLESS = 60  # texts of so many words may do without stop words


class Rule(NamedTuple):
    """A measure must lie between two bounds; None leaves a side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("n_words", 20, None),
    Rule("repeat_share", None, 0.3),
    Rule("mean_word_chars", 2, 14),
    Rule("symbol_share", None, 0.2),
    Rule("dup_line_share", None, 0.5),
    Rule("stop_share", 0.02, None),
    Rule("capital_share", None, 0.3),
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The runs of characters between ASCII white space."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def _joined(hashes: Column, gap: int) -> Column:
    """Hash each element with the one ``gap`` places on; the last ``gap`` have no partner."""

    def pairs(h: Column) -> Column:
        return F.zip_with(h, F.slice(h, F.lit(gap + 1), F.size(h)), lambda a, b: F.xxhash64(a, b))

    return let(hashes, pairs)


def repeated_words(words: Column) -> Column:
    """How many words lie in an 8-word window that the text holds at least twice."""
    count = F.size(words) - (WINDOW - 1)
    # Three doublings hash every run of 1, 2, 4 and at last 8 words.
    windows = F.slice(_joined(_joined(_joined(words, 1), 2), 4), F.lit(1), count)

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))

        def starts(placed: Column) -> Column:
            later = F.slice(placed, F.lit(2), F.size(placed))
            pairs = F.zip_with(placed, later, lambda a, b: F.when(a["h"] == b["h"], F.array(a["at"], b["at"])))
            return F.array_sort(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

        def length(starts: Column) -> Column:
            later = F.slice(starts, F.lit(2), F.size(starts))
            new = F.zip_with(starts, later, lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(new, F.lit(0), lambda total, x: total + x)

        return let(let(placed, starts), length)

    has_repeat = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)
    return F.when(count > 1, let(windows, has_repeat)).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Count what the rules judge in every document; a null text has no words.

    Returns the whole document as one struct column ``doc`` beside the counts, so no column of
    the input can clash with a count.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stops = rf"(?:^|{WHITE_SPACE})(?:{'|'.join(dict.fromkeys(STOP_WORDS))})(?![^\x20\x09-\x0D])"
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeated_words(F.col("words")),
        "n_stop_words": F.regexp_count(text, F.lit(stops)),
        "n_capital_pairs": F.regexp_count(text, F.lit("[A-ZÀ-Þ]{2}")),
    }
    words = docs.select(F.struct(*docs.columns).alias("doc"), "text", split_words(text).alias("words"), lines.alias("lines"))
    return words.select("doc", *(x.cast("long").alias(name) for name, x in counts.items()))


def verdict(rules: tuple[Rule, ...] = RULES) -> Column:
    """Compile the rules into one condition over the counts."""
    c = F.col
    words = F.greatest(c("n_words"), F.lit(1))
    measures = {
        "n_words": c("n_words"),
        "repeat_share": c("n_repeat_words") / words,
        "mean_word_chars": c("word_chars") / words,
        "symbol_share": c("n_symbols") / words,
        "dup_line_share": c("n_dup_lines") / F.greatest(c("n_lines"), F.lit(1)),
        "stop_share": F.when(words > STOPLESS, c("n_stop_words") / words).otherwise(1),
        "capital_share": 2 * c("n_capital_pairs") / F.greatest(c("word_chars"), F.lit(1)),
    }
    passed = F.lit(True)
    for name, least, most in rules:
        if least is not None:
            passed &= measures[name] >= least
        if most is not None:
            passed &= measures[name] <= most
    return passed


def judge(docs: DataFrame) -> DataFrame:
    """Per document: its counts, whether the two basic limits fail, and whether it is kept."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = measure(docs.select("doc_id", "text"))
    return counted.select(
        "doc.doc_id",
        *counted.columns[1:],
        failed.alias("base_failed"),
        (~failed & verdict()).alias("kept"),
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass all rules, with their own columns and nothing else."""
    return measure(docs).where(verdict(rules)).select("doc.*")
