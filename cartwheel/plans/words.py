"""Word counts and token listings over the shopper comment corpus.

Tokenising is a column expression (split or regex) followed by ``explode``;
counting is a hash aggregation with map-side partial counts, so frequent
words never form one large group.  Lines of any length are processed whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.tokens import space_tokens, words
from cartwheel.sources.tables import Tables


def comment_tokens(lines: DataFrame) -> DataFrame:
    """One row per space-separated token with its 1-based position in the line."""
    exploded = lines.select("file_name", "line_no", F.posexplode(space_tokens(F.col("text"))).alias("p", "token"))
    return exploded.select("file_name", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "token")


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each exact space-separated token (case and punctuation kept)."""
    tokens = lines.select(F.explode(space_tokens(F.col("text"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _line_words(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, word) for every normalised word of every line."""
    return lines.select("file_name", "line_no", F.explode(words(F.col("text"))).alias("word"))


def word_count_normalized(lines: DataFrame) -> DataFrame:
    """Occurrences and distinct lines of each normalised word.

    Counts are first taken per (word, line), so the second aggregation sees
    one row per line a word occurs in and needs no distinct-count machinery.
    """
    exploded = _line_words(lines)
    per_line = exploded.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("lines"))


def comment_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    return comment_tokens(Tables(spark, base).comment_lines)


def word_count_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count(Tables(spark, base).comment_lines)


def word_count_normalized_job(spark: SparkSession, base: str) -> DataFrame:
    return word_count_normalized(Tables(spark, base).comment_lines)


# --- result SQL (DuckDB) ------------------------------------------------------------

COMMENT_TOKENS_SQL = """
SELECT file_name, line_no,
       CAST(ROW_NUMBER() OVER (PARTITION BY file_name, line_no ORDER BY i) AS INTEGER) AS pos, token
FROM (SELECT file_name, line_no, unnest(string_split(text, ' ')) AS token,
             generate_subscripts(string_split(text, ' '), 1) AS i
      FROM comment_lines)
WHERE token <> ''
"""

WORD_COUNT_SQL = """
SELECT word, COUNT(*) AS n
FROM (SELECT unnest(string_split(text, ' ')) AS word FROM comment_lines)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_NORMALIZED_SQL = """
SELECT word, COUNT(*) AS n, COUNT(DISTINCT (file_name, line_no)) AS lines
FROM (SELECT file_name, line_no,
             unnest(regexp_extract_all(nfc_normalize(lower(text)), '(?:\\p{L}\\p{M}*|[\\p{Nd}''])+')) AS word
      FROM comment_lines)
GROUP BY word
"""
