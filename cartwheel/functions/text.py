"""Text cleaning expressions for dirty names, codes and export lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space (Unicode-aware), as one anchored pattern.
_EDGE_WS = r"(?U)^\s+|\s+$"


def trim_ws(c: Column | str) -> Column:
    """Remove surrounding white space (spaces, tabs, other Unicode spaces)."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, _EDGE_WS, "")


def blank_to_null(c: Column) -> Column:
    """Empty text becomes null."""
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def null_text(c: Column | str) -> Column:
    """Trimmed text, with empty text or the word NULL (any case) as null."""
    t = trim_ws(c)
    return F.when((t == "") | (F.upper(t) == "NULL"), F.lit(None).cast("string")).otherwise(t)


def normalize_status(c: Column | str) -> Column:
    """Order status trimmed and upper-cased; null stays null."""
    return F.upper(trim_ws(c))


def normalize_gender(c: Column | str) -> Column:
    """Gender trimmed and upper-cased; anything but M or F becomes null."""
    g = F.upper(trim_ws(c))
    return F.when(g.isin("M", "F"), g).otherwise(F.lit(None).cast("string"))


def lower_email(c: Column | str) -> Column:
    """E-mail trimmed and lower-cased; empty becomes null."""
    return blank_to_null(F.lower(trim_ws(c)))


def strip_bom_and_cr(c: Column | str) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, r"^\x{FEFF}", ""), r"\r\z", "")
