"""Column expressions that cut texts into words and lines."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII characters that separate words when only letters, digits and all characters
# beyond ASCII count; texts are lower-cased first.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

_SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isdigit() and chr(c) not in ascii_lowercase)
_WHITE_SPACE = " \t\n\v\f\r"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else; ``lower`` alone would change other letters."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase))


def _split(text: Column, ends: str, pattern: str) -> Column:
    # Cleared ends leave no empty first or last word, which is cheaper than removing them.
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(ends))
    return F.when(inner != "", F.split(inner, pattern)).otherwise(F.array().cast("array<string>"))


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation; null has none."""
    return _split(lower_ascii(text.cast("string")), _SEPARATORS, SEPARATORS)


def spaced_words(text: Column) -> Column:
    """Words as they stand between ASCII white space; null has none."""
    return _split(text.cast("string"), _WHITE_SPACE, WHITE_SPACE)
