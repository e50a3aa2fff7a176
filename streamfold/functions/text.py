"""Text functions of the moderation filter: tokens, case folding, cleaning and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates tokens: tab, LF, VT, FF, CR, U+0085 and every Unicode space
# separator (Zs, which includes space and U+00A0), line separator (Zl) and paragraph
# separator (Zp). U+001C and the other information separators are not white space.
WHITESPACE_RUN = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"

# Punctuation trimmed from both ends of a token before it is looked up.
TRIMMED_PUNCTUATION = ".,!?;:\"'"

# Characters whose full lower-case mapping differs from the simple one-to-one mapping:
# capital I with dot above (simple mapping: i) and capital sigma (simple mapping: σ, never ς).
FULL_CASE_SOURCES = "İΣ"
SIMPLE_CASE_TARGETS = "iσ"


def fold_case(text: Column) -> Column:
    """Lower case by simple, code point by code point mapping (İ gives i, Σ gives σ, ß stays)."""
    return F.lower(F.translate(text, FULL_CASE_SOURCES, SIMPLE_CASE_TARGETS))


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space characters, in order."""
    return F.filter(F.split(text, WHITESPACE_RUN), lambda t: t != F.lit(""))


def token_key(token: Column) -> Column:
    """The dictionary key a token is looked up under: trimmed of punctuation, then folded."""
    return fold_case(F.btrim(token, F.lit(TRIMMED_PUNCTUATION)))


def mask_token(token: Column) -> Column:
    """One star per UTF-8 byte of the whole token, punctuation included."""
    return F.repeat(F.lit("*"), F.octet_length(token))


def mask_flags(text: Column, flags: Column, any_masked: Column) -> Column:
    """Mask the tokens of ``text`` whose flag is true and join all tokens with single spaces.

    ``flags`` holds one boolean per token. When ``any_masked`` is false the text is returned
    untouched, white space included. Arrays are paired element by element, so no lambda refers
    to a computed column (which Spark would recompute for every element).
    """
    masked = F.array_join(
        F.zip_with(tokens(text), flags, lambda t, f: F.when(f, mask_token(t)).otherwise(t)), " "
    )
    return F.when(any_masked, masked).otherwise(text)


def mask_positions(text: Column, positions: Column) -> Column:
    """Mask the tokens of ``text`` at the given 0-based positions and join them with spaces.

    When ``positions`` is null or empty the text is returned untouched, white space included.
    ``positions`` must be a plain column (not an expression), as the lambda reads it per token.
    """
    masked = F.array_join(
        F.transform(
            tokens(text),
            lambda t, i: F.when(F.array_contains(positions, i), mask_token(t)).otherwise(t),
        ),
        " ",
    )
    return F.when(F.coalesce(F.size(positions), F.lit(0)) > 0, masked).otherwise(text)
