"""Find credentials in whole texts and link the parts that belong together.

Strong forms (an assigned password or token, a cloud access key, a long hexadecimal string)
are reported wherever they stand. Weak forms, such as a user id, a random-looking word or an
endpoint address, are reported only where a complementary part lies close by. Matching and
linking use Spark's own functions: one pass over the texts, then one shuffle of short rows.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCOPE = 300  # characters between parts that still belong together
MARK = "[SECRET]"


class Form(NamedTuple):
    """One form of credential part. ``value`` is the group whose length must reach ``least``."""

    kind: str
    pattern: str
    value: int
    least: int
    role: str  # identifier, secret or endpoint
    strong: bool


FORMS = (
    Form("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         2, 6, "secret", True),
    Form("access", r"AKIA[A-Z0-9]+", 0, 20, "identifier", True),
    Form("hex", r"[0-9a-f]{24,}", 0, 24, "secret", True),
    Form("user", r"""(?i)\b(?:client|account|tenant|user)[_-]?(?:id|name)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""",
         1, 4, "identifier", False),
    Form("key", r"\b(?=[A-Za-z+/_]*[0-9])(?=[A-Z0-9+/_]*[a-z])(?=[a-z0-9+/_]*[A-Z])[A-Za-z0-9+/_]{30,}",
         0, 30, "secret", False),
    Form("endpoint", r"""\bhttps?://[^\s"'<>]+""", 0, 10, "endpoint", False),
)


def _hits(text: Column, at: int, form: Form) -> Column:
    """Each match as (form, n-th match, characters since the match before, length, value length)."""
    parts = F.arrays_zip(
        F.split(text, form.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.value)).alias("value"),
    )
    row = lambda x, n: F.struct(
        F.lit(at).alias("form"), n.alias("n"), F.length(x["gap"]).alias("gap"),
        F.length(x["hit"]).alias("size"), F.length(x["value"]).alias("value"),
    )
    found = F.filter(F.transform(parts, row), lambda x: x["size"].isNotNull())
    return F.when(text.rlike(form.pattern), found)


def find_spans(docs: DataFrame, forms: tuple[Form, ...] = FORMS, scope: int = SCOPE) -> DataFrame:
    """Per document: ``spans``, its reported parts in order of (start, form).

    Each is a struct of start, form (place in ``forms``), end, kind and strong. Positions count
    characters from 0, the end is exclusive. A null text counts as empty and has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    hits = F.concat(*(F.coalesce(_hits(text, k, form), F.array()) for k, form in enumerate(forms)))
    rows = docs.select("doc_id", F.explode_outer(hits).alias("hit")).select("doc_id", "hit.*").repartition("doc_id")

    def of(name: str) -> Column:
        return F.get(F.array(*(F.lit(getattr(form, name)) for form in forms)), F.col("form"))

    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("doc_id", "form").orderBy("n"))
    spans = (
        rows.withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("size"))
        .withColumn("form", F.when(F.col("value") >= of("least"), F.col("form")))  # too short: no part
        .select("doc_id", "start", "form", "end", *(of(x).alias(x) for x in ("kind", "role", "strong")))
    )
    # The nearest end before and the nearest start after each part, by running over the parts both ways.
    onward, back = (Window.partitionBy("doc_id").orderBy(x).rangeBetween(Window.unboundedPreceding, 0) for x in ("start", F.desc("start")))
    before = lambda which: F.max(F.when(which, F.col("end"))).over(onward)
    after = lambda which: F.min(F.when(which, F.col("start"))).over(back)

    def near(role: str) -> Column:
        """Whether a part of some role lies within the scope: an interval join."""
        which = F.col("role") == role
        return F.coalesce(F.col("start") - before(which) <= scope, F.lit(False)) | F.coalesce(after(which) - F.col("end") <= scope, F.lit(False))

    linked = F.when(F.col("role") == "secret", near("identifier") | near("endpoint")).otherwise(near("secret"))
    # A weak part that overlaps a strong one adds nothing.
    strong = F.col("strong")
    free = ~F.coalesce((before(strong) > F.col("start")) | (after(strong) < F.col("end")), F.lit(False))
    part = F.when(F.col("form").isNotNull() & (strong | (linked & free)), F.struct("start", "form", "end", "kind", "strong"))
    return spans.withColumn("part", part).groupBy("doc_id").agg(F.sort_array(F.collect_list("part")).alias("spans"))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def span_report(docs: DataFrame) -> DataFrame:
    """Per document: how many parts of each strong form, their digest, and all reported spans."""
    spans, strong = F.col("spans"), F.filter("spans", lambda x: x["strong"])
    count = lambda kind: F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")
    return find_spans(docs).select(
        "doc_id",
        *(count(form.kind).alias(f"n_{form.kind}") for form in FORMS if form.strong),
        F.sha2(_written(strong), 256).alias("base_sha256"),
        _written(spans).alias("spans"),
    )


def redact(docs: DataFrame) -> DataFrame:
    """The same documents with every reported span of their texts replaced by a mark; null texts stay null."""
    found = find_spans(docs).where(F.size("spans") > 0)

    def cut(text: Column, spans: Column) -> Column:
        # What is kept before each span; overlapping spans leave nothing between them.
        ends = F.transform(spans, lambda x, n: F.array_max(F.concat(F.array(F.lit(0).cast("long")), F.transform(F.slice(spans, 1, n), lambda y: y["end"]))))
        kept = F.zip_with(spans, ends, lambda x, e: F.when(x["start"] >= e, F.concat(F.substring(text, e + 1, x["start"] - e), F.lit(MARK))).otherwise(""))
        last = F.array_max(F.transform(spans, lambda x: x["end"]))
        return F.concat(F.array_join(kept, ""), F.substring(text, last + 1, F.length(text)))

    text = F.when(F.col("found.spans").isNull(), F.col("d.text")).otherwise(cut(F.col("d.text"), F.col("found.spans")))
    joined = docs.alias("d").join(found.alias("found"), F.col("d.doc_id") == F.col("found.doc_id"), "left")
    return joined.select(*(text.alias(c) if c == "text" else F.col(f"d.{c}") for c in docs.columns))
