"""Writers for results: delimited text lines, TSV, Parquet and stamped runs.

Every writer refuses to replace an existing folder (``errorifexists``), so a
finished export is never silently overwritten; a new run goes into a new
stamped folder next to the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How text exports spell a null field, so that nulls and empty text stay apart.
NULL_MARK = "\\N"

_TEXT_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARK,
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Zone-less timestamps are written with microseconds unless a caller asks for
# a shorter pattern; reading accepts both.
FULL_TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
READ_TIMESTAMP = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with its text columns changed."""
    return df.select(*[change(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
                       for f in df.schema.fields])


def _escaped(text: Column) -> Column:
    """Backslashes and line breaks as two characters each, so that a row is one line."""
    for plain, sign in (("\\", "\\"), ("\n", "n"), ("\r", "r")):
        text = F.replace(text, F.lit(plain), F.lit("\\" + sign))
    return text


def _restored(text: Column) -> Column:
    line_breaks = lambda part: F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), line_breaks), "\\")


def write_text(df: DataFrame, path: str, sep: str = "\t", timestamp_format: str = FULL_TIMESTAMP) -> str:
    """Write one text line per row with real field values; fail if ``path`` exists.

    Fields are separated by ``sep``; a field containing the separator or a
    quote is quoted; null is written as ``\\N``, a line break as ``\\n`` or ``\\r``
    and a backslash as two; spaces are kept as they are; zone-less timestamps use
    ``timestamp_format``.
    """
    (_texts(df, _escaped).write.mode("errorifexists").options(**_TEXT_OPTIONS).option("sep", sep)
     .option("timestampNTZFormat", timestamp_format).csv(path))
    return path


def read_text(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "\t") -> DataFrame:
    """Read lines written by :func:`write_text` back into typed columns."""
    options = {k: v for k, v in _TEXT_OPTIONS.items() if k != "emptyValue"}
    rows = (spark.read.schema(schema).options(**options).option("sep", sep)
            .option("timestampNTZFormat", READ_TIMESTAMP).option("mode", "FAILFAST").csv(path))
    return _texts(rows, _restored)


def write_tsv(df: DataFrame, path: str, timestamp_format: str = FULL_TIMESTAMP) -> str:
    """Write ``key<TAB>value`` lines without a header; fail if ``path`` exists."""
    return write_text(df, path, sep="\t", timestamp_format=timestamp_format)


def write_parquet(df: DataFrame, path: str) -> str:
    """Write Parquet; fail if ``path`` exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def snapshot_path(base: str, stamp: str) -> str:
    """The folder of one stamped run: ``<base>/run=<stamp>``."""
    return f"{base.rstrip('/')}/run={stamp}"


def write_snapshot(df: DataFrame, base: str, stamp: str, fmt: str = "parquet") -> str:
    """Write ``df`` into its own run folder under ``base``; earlier runs are untouched."""
    path = snapshot_path(base, stamp)
    if fmt == "parquet":
        return write_parquet(df, path)
    return write_text(df, path)
