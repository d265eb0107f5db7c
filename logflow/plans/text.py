"""Word frequencies, tokenisation and ordered listing of plain text lines.

Tokens are split on the single space character only.  Trailing empty tokens are dropped while
leading and inner ones are kept (a double space yields an empty-string token), an empty line gives
one empty token and a non-empty line of only spaces gives none.  Tokens compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.columns import split_fields
from logflow.sources.tables import read_table


def word_count(lines: DataFrame) -> DataFrame:
    """``(word, n)`` for every distinct token, most frequent first, ties by word."""
    words = lines.select(F.explode(split_fields(F.col("line"), " ")).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.desc("n"), F.asc("word"))


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    exploded = lines.select(
        "file_name", "line_no", F.posexplode(split_fields(F.col("line"), " ")).alias("p", "token"))
    return exploded.select("file_name", "line_no", (F.col("p") + 1).cast("int").alias("pos"),
                           "token")


def text_head(lines: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` lines in file order (file name, then line number); a top-k, not a sort."""
    return lines.orderBy("file_name", "line_no").limit(n).select("file_name", "line_no", "line")


def run_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count(read_table(spark, data_dir, "text_lines"))


def run_tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tokenize_lines(read_table(spark, data_dir, "text_lines"))


def run_text_head(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return text_head(read_table(spark, data_dir, "text_lines"), n)


_TOKENS_SQL = """
SELECT file_name, line_no, t.token, t.pos
FROM (SELECT file_name, line_no,
             CASE WHEN line <> '' AND regexp_replace(line, '( )+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, '( )+$', ''), ' ') END AS parts
      FROM text_lines),
     LATERAL (SELECT unnest(parts) AS token, generate_subscripts(parts, 1) AS pos) t
"""

WORD_COUNT_SQL = f"""
SELECT token AS word, count(*)::BIGINT AS n FROM ({_TOKENS_SQL}) GROUP BY token
ORDER BY n DESC, word
"""

TOKENIZE_LINES_SQL = f"""
SELECT file_name, line_no, pos::INTEGER AS pos, token FROM ({_TOKENS_SQL})
"""

TEXT_HEAD_SQL = """
SELECT file_name, line_no, line FROM text_lines ORDER BY file_name, line_no LIMIT 10
"""
