"""Text column expressions.  All are built-in Spark expressions (JVM side,
inside whole-stage code generation); none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points of the Unicode White_Space property, as a regex class:
# U+0009-U+000D, U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE_CLASS = (
    r"[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def trim_white_space(col: Column) -> Column:
    """Remove Unicode white space from both ends (Spark's ``trim`` only removes ' ')."""
    return F.regexp_replace(col, f"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$", "")


def collapse_white_space(col: Column) -> Column:
    """Trim, then replace every inner run of white space by one blank."""
    return F.regexp_replace(trim_white_space(col), f"{WHITE_SPACE_CLASS}+", " ")


def split_list(col: Column, sep: str = ",") -> Column:
    """Split a delimited string exactly: no trimming, empty pieces kept, NULL stays NULL."""
    return F.split(col, sep, -1)


def count_list(col: Column, sep: str = ",", null_value: int = -1) -> Column:
    """Number of pieces of a delimited list; an empty string has one piece and
    NULL gives ``null_value``."""
    return F.when(col.isNull(), F.lit(null_value)).otherwise(F.size(split_list(col, sep)))


def cut(col: Column, n: int) -> Column:
    """Keep the first ``n`` characters (Unicode code points)."""
    return F.substring(col, 1, n)


def drop_prefix(col: Column, n: int = 2, keep: int = 99) -> Column:
    """Drop the first ``n`` characters, then keep at most ``keep`` of the rest."""
    return F.substring(col, n + 1, keep)


def utf8_bytes(col: Column) -> Column:
    return F.octet_length(col)


def ascii_digits(col: Column) -> Column:
    """True when the value is one or more ASCII digits and nothing else."""
    return col.rlike(r"^[0-9]+\z")
