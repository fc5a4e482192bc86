"""Word counting over post lines: tokens, counts, per-language counts, vocabulary.

All counts treat every stored row as an occurrence, re-delivered copies
included.  Grouping by word uses Spark's two-phase hash aggregate: each task
pre-counts its own words before the shuffle, so a very common word costs one
row per task in the exchange, not one row per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import duckdb_tokens, explode_tokens, split_pieces
from rillet.operators.partitioning import spread

# Reference SQL (DuckDB) over a view ``posts``: the count of each token.
WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count
FROM (SELECT unnest({duckdb_tokens('line')}) AS word FROM posts)
WHERE word <> ''
GROUP BY word
"""

TOKENIZE_SQL = f"""
SELECT post_id, token
FROM (SELECT post_id, unnest({duckdb_tokens('line')}) AS token FROM posts)
WHERE token <> ''
"""

TOKEN_ROWS_SQL = f"""
SELECT word
FROM (SELECT unnest({duckdb_tokens('line')}) AS word FROM posts)
WHERE word <> ''
"""

WORD_COUNT_BY_LANG_SQL = f"""
SELECT lang, word, count(*) AS count
FROM (SELECT lang, unnest({duckdb_tokens('line')}) AS word FROM posts)
WHERE word <> ''
GROUP BY lang, word
"""

VOCABULARY_SIZE_SQL = f"""
WITH t AS (
  SELECT list_filter({duckdb_tokens('line')}, lambda x: x <> '') AS toks FROM posts
)
SELECT
  (SELECT count(DISTINCT w) FROM (SELECT unnest(toks) AS w FROM t)) AS distinct_words,
  (SELECT coalesce(sum(len(toks)), 0) FROM t)::BIGINT AS tokens,
  (SELECT count(*) FROM t WHERE len(toks) > 0) AS lines
"""


def tokenize(posts: DataFrame, line: str = "line", key: str = "post_id") -> DataFrame:
    """(post_id, token): one row per token occurrence."""
    return explode_tokens(spread(posts.select(key, line)), line, "token", key)


def word_count(lines: DataFrame, line: str = "line") -> DataFrame:
    """(word, count) over all rows of ``lines``."""
    tokens = explode_tokens(spread(lines.select(line)), line, "word")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_lang(posts: DataFrame, lang: str = "lang", line: str = "line") -> DataFrame:
    """(lang, word, count); a null language is its own group."""
    return (
        explode_tokens(spread(posts.select(lang, line)), line, "word", lang)
        .groupBy(lang, "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def vocabulary_size(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row: distinct_words, tokens, and lines holding at least one token.

    ``posexplode`` numbers the tokens of each line, so the first token of a
    line marks a line with content; one aggregate computes all three values.
    """
    pieces = spread(lines.select(line)).select(
        F.posexplode(F.array_remove(split_pieces(line), "")).alias("pos", "word")
    )
    return pieces.agg(
        F.countDistinct("word").alias("distinct_words"),
        F.count(F.lit(1)).alias("tokens"),
        F.count(F.when(F.col("pos") == 0, True)).alias("lines"),
    )


def approx_distinct_words(lines: DataFrame, line: str = "line", rsd: float = 0.015) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct tokens.

    ``rsd`` is the relative standard deviation of the sketch.  0.015 gives
    8192 registers and a standard error near 1.15%, so a 5% error bound lies
    beyond four standard deviations; each task ships only that fixed-size
    sketch to the final merge.  (0.01 doubles the registers and, measured,
    nearly doubles the time of the aggregation.)
    """
    return explode_tokens(spread(lines.select(line)), line, "word").agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("distinct_words_estimate")
    )
