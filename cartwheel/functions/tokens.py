"""Tokenising expressions for free text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A word is a maximal run of Unicode letters (with their combining marks),
# decimal digits of any script, or apostrophes.
WORD_PATTERN = r"(?:\p{L}\p{M}*|[\p{Nd}'])+"


def space_tokens(c: Column) -> Column:
    """Tokens split at every U+0020 space, empty tokens removed; case,
    punctuation and tabs kept inside tokens."""
    return F.filter(F.split(c, " ", -1), lambda t: t != "")


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normalisation (Spark has no built-in for it), per Arrow batch."""
    return text.str.normalize("NFC")


def words(c: Column) -> Column:
    """Lower-cased, NFC-normalised words: runs of letters, digits, apostrophes.

    ASCII text is already in NFC form, so the normaliser receives null for it
    and only text with other characters crosses into Python.
    """
    lowered = F.lower(c)
    ascii_only = c.rlike(r"^[\x00-\x7F]*$")
    normalised = F.coalesce(nfc(F.when(~ascii_only, lowered)), lowered)
    return F.regexp_extract_all(normalised, F.lit(WORD_PATTERN), 0)
