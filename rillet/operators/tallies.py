"""The (word, count) template pipeline: filter, rename, SQL, totals.

The rows are taken exactly as stored: no trimming, no case change, repeats
kept, and a null word still passes a filter on its count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Reference SQL (DuckDB) over a view ``word_tallies``.
TEMPLATE_FILTER_SQL = "SELECT word, count FROM word_tallies WHERE count > 1"
ALL_TALLIES_SQL = "SELECT word, count FROM word_tallies"
PROJECT_RENAME_SQL = "SELECT word AS item, count AS value FROM word_tallies"
TALLY_TOTALS_SQL = """
SELECT word, count(*) AS rows, CAST(sum(count) AS BIGINT) AS total FROM word_tallies GROUP BY word
"""

# The template's SQL step, run by Spark over the tallies bound as ``{t}``.
UPPER_FILTER_QUERY = "SELECT upper(word) AS word, `count` FROM {t} WHERE `count` > 1"


def keep_counted(tallies: DataFrame, minimum_exclusive: int = 1) -> DataFrame:
    """Rows whose count is not null and greater than ``minimum_exclusive``."""
    return tallies.filter(F.col("count") > F.lit(minimum_exclusive)).select("word", "count")


def project_rename(tallies: DataFrame) -> DataFrame:
    """The rows under the names item and value."""
    return tallies.select(F.col("word").alias("item"), F.col("count").alias("value"))


def sql_upper_filter(spark: SparkSession, tallies: DataFrame) -> DataFrame:
    """SQL over the tallies: upper-case the word, keep counts above one.

    ``upper`` is the Unicode default full mapping ('straße' -> 'STRASSE').
    """
    return spark.sql(UPPER_FILTER_QUERY, t=tallies)


def tally_totals(tallies: DataFrame) -> DataFrame:
    """(word, rows, total) per exact word; null is its own group."""
    return tallies.groupBy("word").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").cast("bigint").alias("total")
    )
