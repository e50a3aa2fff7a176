"""Strict decoding of JSON record values into typed fields, with Go decoder semantics.

A value is accepted when it is exactly one JSON object, or the literal ``null``, with only
whitespace around it. Field names match case-insensitively and the last matching field wins;
unknown fields are ignored. Text fields must hold JSON strings and integer fields JSON
integers that fit in 64 bits; a missing or null field gives empty text or 0 (or null for
fields declared nullable). Everything runs as Spark expressions on the variant type.

Decoding is done in several projections (parse, fold names, pick fields, find kinds, type them) so
that each step is computed once per row; Spark keeps such projections apart rather than repeating
costly expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.session import prepare

TEXT = "text"
INTEGER = "integer"

_OBJ = "_json_obj"
_TEXT = "_json_text"
_NAMES = "_json_names"


def single_value(text: Column, path: str = "") -> Column:
    """Parse ``text`` as exactly one JSON value with nothing but white space after it, or null.

    ``path`` (such as ``.payload``) picks a part of the value. The text is parsed once, as the first of two
    array elements. The second is the text's hash: trailing garbage, a second value or a closing bracket
    in the text would make the parse fail or leave something else in its place.
    """
    mark = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # A lambda reads the parsed value twice without parsing it again.
    value = lambda v: F.when(F.try_variant_get(v, "$[1]", "bigint") == mark, F.try_variant_get(v, f"$[0]{path}", "variant"))
    return F.try_element_at(F.transform(F.array(both), value), F.lit(1))


def _parse_single(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value: a struct (is_null, obj map) or null."""
    root = single_value(text)
    return F.struct(
        F.coalesce(F.is_variant_null(root), F.lit(False)).alias("is_null"),
        root.try_cast("map<string,variant>").alias("obj"),
    )


def _field(obj: Column, names: Column, text: Column, name: str) -> Column:
    """The variant value of field ``name`` matched case-insensitively, the last one winning.

    ``names`` are the object's names in lower case. The variant keeps one value per exact name (the
    last, given duplicate keys are allowed) but not the order of names, so when several spellings of
    the name differ only in case, the order is read from the raw text.
    """
    last_in_text = F.try_element_at(
        F.filter(F.json_object_keys(text), lambda k: F.lower(k) == F.lit(name)), F.lit(-1)
    )
    at = F.nullif(F.array_position(names, F.lit(name)), F.lit(0)).cast("int")
    several = F.size(F.array_remove(names, F.lit(name))) < F.size(names) - 1
    return F.when(several, F.try_element_at(obj, last_in_text)).otherwise(F.try_element_at(F.map_values(obj), at))


def decode_json(
    df: DataFrame,
    text: Column,
    fields: dict[str, str],
    prefix: str = "_f_",
    nullable: frozenset[str] = frozenset(),
) -> DataFrame:
    """Add ``_valid`` and one typed column ``<prefix><name>`` per field of the JSON in ``text``.

    ``fields`` maps field names (lower case) to :data:`TEXT` or :data:`INTEGER`. Names in
    ``nullable`` give null instead of empty text or 0 when missing or null.
    """
    prepare(df.sparkSession)
    base = df.columns
    parsed = df.withColumn(_TEXT, text).withColumn(_OBJ, _parse_single(F.col(_TEXT)))
    obj = F.col(f"{_OBJ}.obj")
    named = parsed.withColumn(_NAMES, F.transform(F.map_keys(obj), F.lower))
    picked = named.select(
        *base,
        (F.col(f"{_OBJ}.is_null") | obj.isNotNull()).alias("_shape_ok"),
        *[_field(obj, F.col(_NAMES), F.col(_TEXT), name).alias(f"_v_{name}") for name in fields],
    )
    picked = picked.select("*", *[F.schema_of_variant(f"_v_{name}").alias(f"_k_{name}") for name in fields])
    checks = [F.col("_shape_ok")]
    typed = []
    for name, kind in fields.items():
        v = F.col(f"_v_{name}")
        kind_of = F.col(f"_k_{name}")
        absent = v.isNull() | (kind_of == F.lit("VOID"))
        if kind == TEXT:
            ok = absent | (kind_of == F.lit("STRING"))
            value = F.when(kind_of == F.lit("STRING"), F.variant_get(v, "$", "string"))
            default = F.lit(None).cast("string") if name in nullable else F.lit("")
        else:
            ok = absent | (kind_of == F.lit("BIGINT"))
            value = F.when(kind_of == F.lit("BIGINT"), F.variant_get(v, "$", "bigint"))
            default = F.lit(None).cast("bigint") if name in nullable else F.lit(0).cast("bigint")
        checks.append(F.coalesce(ok, F.lit(True)))
        typed.append(F.coalesce(value, default).alias(f"{prefix}{name}"))
    valid = checks[0]
    for c in checks[1:]:
        valid = valid & c
    return picked.select(*base, F.coalesce(valid, F.lit(False)).alias("_valid"), *typed)


def json_valid(df: DataFrame, text: Column, fields: dict[str, str]) -> DataFrame:
    """Add only ``_valid``: whether ``text`` decodes under ``fields``."""
    return decode_json(df, text, fields, prefix="_unused_").select(*df.columns, "_valid")


def rows_where_valid(decoded: DataFrame, valid: bool = True, flag: str = "_valid") -> DataFrame:
    """Rows of ``decoded`` whose ``flag`` equals ``valid``, without the flag column.

    Written as a generator over a zero- or one-element array rather than a filter: a filter
    on the flag would be pushed below the decoding projections with the whole decoding
    expression copied into it, repeating the JSON parse for every field reference.
    """
    cols = [c for c in decoded.columns if c != flag]
    packed = F.when(F.col(flag) == F.lit(valid), F.array(F.struct(*[F.col(c) for c in cols])))
    return decoded.select(F.inline(packed))
