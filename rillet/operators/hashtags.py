"""Hashtag analytics over post lines.

A hashtag is a token (see :mod:`rillet.functions.text`) whose first character
is ``#``, kept whole.  Every function first drops lines without a ``#``
(a cheap scan-side filter) and then keeps only hashtag tokens, so the
shuffles that follow carry hashtags only.

The most common hashtag is very hot.  Counting aggregates partially inside
each task before the shuffle, so the hot tag sends one row per task; distinct
counts shuffle on (hashtag, id) pairs, which spreads the hot tag over many
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rillet.functions.timeparts import MICROS_PER_HOUR, day_start, hour_start, utc_day, utc_hour
from rillet.operators.partitioning import spread
from rillet.functions.text import (
    HASHTAG_PATTERN, duckdb_tokens, explode_tokens, hashtag_array, is_hashtag, may_hold_hashtag,
)

_DUCK_TAGS = f"""
  SELECT *, unnest({duckdb_tokens('line')}) AS hashtag
  FROM posts WHERE line LIKE '%#%'
"""

# Reference SQL (DuckDB) over a view ``posts``: occurrences of each hashtag.
HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, count(*) AS count FROM ({_DUCK_TAGS}) WHERE starts_with(hashtag, '#') GROUP BY hashtag
"""

TOP_HASHTAGS_SQL = f"""
WITH c AS ({HASHTAG_COUNTS_SQL}),
r AS (SELECT hashtag, count, CAST(rank() OVER (ORDER BY count DESC) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""

HASHTAG_AUTHOR_REACH_SQL = f"""
SELECT hashtag, count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors
FROM ({_DUCK_TAGS}) WHERE starts_with(hashtag, '#') GROUP BY hashtag
"""

HOURLY_HASHTAG_COUNTS_SQL = f"""
SELECT hashtag, date_trunc('hour', posted_at)::TIMESTAMP AS window_start,
       (date_trunc('hour', posted_at) + INTERVAL 1 HOUR)::TIMESTAMP AS window_end, count(*) AS count
FROM ({_DUCK_TAGS}) WHERE starts_with(hashtag, '#') GROUP BY ALL
"""

HASHTAG_COOCCURRENCE_SQL = f"""
WITH t AS (
  SELECT DISTINCT post_id, hashtag FROM ({_DUCK_TAGS}) WHERE starts_with(hashtag, '#')
)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY 1, 2
"""

RISING_HASHTAGS_SQL = f"""
WITH t AS (SELECT CAST(posted_at AS DATE) AS day, hashtag FROM ({_DUCK_TAGS}) WHERE starts_with(hashtag, '#')),
d AS (SELECT max(CAST(posted_at AS DATE)) AS last_day FROM posts),
c AS (
  SELECT hashtag,
         count(*) FILTER (WHERE day BETWEEN last_day - 6 AND last_day) AS recent,
         count(*) FILTER (WHERE day BETWEEN last_day - 13 AND last_day - 7) AS previous
  FROM t, d GROUP BY hashtag
)
SELECT hashtag, recent, previous, recent / (previous + 1) AS growth FROM c WHERE recent >= 20
"""

RELATED_HASHTAGS_SQL = f"""
WITH p AS ({HASHTAG_COOCCURRENCE_SQL}), u AS ({HASHTAG_AUTHOR_REACH_SQL}),
b AS (SELECT tag_a AS hashtag, tag_b AS related, posts FROM p UNION ALL SELECT tag_b, tag_a, posts FROM p),
o AS (SELECT b.*, b.posts / (x.posts + y.posts - b.posts) AS overlap
      FROM b JOIN u x ON x.hashtag = b.hashtag JOIN u y ON y.hashtag = b.related)
SELECT hashtag, related, CAST(row_number() OVER (PARTITION BY hashtag ORDER BY overlap DESC, posts DESC, related) AS INTEGER) AS rank,
       posts AS shared_posts, overlap
FROM o QUALIFY rank <= 5
"""

AUTHOR_HASHTAG_SPREAD_SQL = f"""
WITH t AS (SELECT author_id, post_id, hashtag FROM ({_DUCK_TAGS}) WHERE starts_with(hashtag, '#')),
a AS (SELECT author_id, count(DISTINCT post_id) AS posts FROM posts GROUP BY 1),
g AS (SELECT author_id, count(DISTINCT hashtag) AS tags, count(DISTINCT post_id) AS tagged FROM t GROUP BY 1)
SELECT author_id, posts, coalesce(tags, 0) AS distinct_hashtags, coalesce(tagged, 0) / posts AS tagged_share
FROM a LEFT JOIN g USING (author_id)
"""

LATE_ARRIVAL_HASHTAGS_SQL = f"""
WITH w AS (
  SELECT *, max(posted_at) OVER (ORDER BY ingested_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
            - INTERVAL 2 HOUR AS watermark FROM posts
),
t AS (SELECT date_trunc('hour', posted_at) AS hour, watermark, unnest({duckdb_tokens('line')}) AS hashtag FROM w)
SELECT hour::TIMESTAMP AS hour_start, count(*) AS hashtags,
       count(*) FILTER (WHERE hour + INTERVAL 1 HOUR <= watermark) AS dropped,
       count(*) FILTER (WHERE hour + INTERVAL 1 HOUR <= watermark) / count(*) AS dropped_share
FROM t WHERE starts_with(hashtag, '#') GROUP BY hour
"""


def hashtag_tokens(posts: DataFrame, line: str = "line", *keep: str) -> DataFrame:
    """One row per hashtag occurrence, column ``hashtag``, with ``keep`` columns."""
    return (
        explode_tokens(spread(posts.filter(may_hold_hashtag(line)).select(line, *keep)), line, "hashtag", *keep)
        .filter(is_hashtag("hashtag"))
    )


def hashtag_counts(posts: DataFrame, line: str = "line") -> DataFrame:
    """(hashtag, count) over all rows; no time window and no ranking."""
    return hashtag_tokens(posts, line).groupBy("hashtag").agg(F.count(F.lit(1)).alias("count"))


def top_hashtags(posts: DataFrame, k: int = 10, line: str = "line") -> DataFrame:
    """Hashtags of rank <= k by count, ties at the cut kept.

    rank = 1 + number of hashtags with a strictly greater count.  Only the k
    largest distinct counts are ranked, so any number of ties costs nothing.
    """
    counts = hashtag_counts(posts, line)
    best = counts.groupBy("count").agg(F.count(F.lit(1)).alias("tags")).orderBy(F.col("count").desc()).limit(k)
    greater = Window.orderBy(F.col("count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = best.select("count", (F.coalesce(F.sum("tags").over(greater), F.lit(0)) + 1).cast("int").alias("rank"))
    return counts.join(F.broadcast(ranks.filter(F.col("rank") <= k)), "count").select("hashtag", "count", "rank")


def hashtag_author_reach(posts: DataFrame, line: str = "line") -> DataFrame:
    """(hashtag, posts, authors): distinct post ids and distinct authors per tag."""
    tags = hashtag_tokens(posts, line, "post_id", "author_id")
    return tags.groupBy("hashtag").agg(
        F.countDistinct("post_id").alias("posts"),
        F.countDistinct("author_id").alias("authors"),
    )


def hashtag_cooccurrence(posts: DataFrame, line: str = "line") -> DataFrame:
    """(tag_a, tag_b, posts) for pairs of distinct hashtags used in one post.

    Each post's distinct, sorted hashtags are computed in place (no shuffle);
    only posts with two or more tags are de-duplicated, and each tag is paired
    with those after it in the post's sorted array, so no join is needed and
    the pairs of a post are never held together.
    """
    tags = F.array_sort(F.array_distinct(hashtag_array(line)))
    per_post = (
        spread(posts.filter(may_hold_hashtag(line)).select("post_id", line))
        .select("post_id", tags.alias("tags"))
        .filter(F.size("tags") >= 2)
        # Rows sharing a post id are re-delivered copies with the same tags,
        # so a plain distinct (a hash aggregate, no sort) keeps one per post.
        .distinct()
    )
    firsts = per_post.select("tags", F.posexplode("tags").alias("at", "tag_a"))
    pairs = firsts.select("tag_a", F.explode(F.slice("tags", F.col("at") + 2, F.size("tags"))).alias("tag_b"))
    return pairs.groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))


def related_hashtags(posts: DataFrame, k: int = 5, line: str = "line") -> DataFrame:
    """(hashtag, related, rank, shared_posts, overlap): the ``k`` tags whose posts overlap most.

    Overlap is the number of posts with both tags over that of posts with
    either.  Ties go to more shared posts, then to the smaller tag.
    """
    uses = hashtag_tokens(posts, line, "post_id").distinct().groupBy("hashtag").agg(F.count(F.lit(1)).alias("uses"))
    pairs = hashtag_cooccurrence(posts, line)
    pairs = pairs.join(uses.toDF("tag_a", "uses_a"), "tag_a").join(uses.toDF("tag_b", "uses_b"), "tag_b")
    overlap = F.col("posts") / (F.col("uses_a") + F.col("uses_b") - F.col("posts"))
    found = pairs.select("tag_a", "tag_b", F.col("posts").alias("shared_posts"), overlap.alias("overlap"))
    both = found.toDF("hashtag", "related", "shared_posts", "overlap").unionByName(
        found.toDF("related", "hashtag", "shared_posts", "overlap")
    )
    best = Window.partitionBy("hashtag").orderBy(F.desc("overlap"), F.desc("shared_posts"), "related")
    ranked = both.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("hashtag", "related", "rank", "shared_posts", "overlap")


def author_hashtag_spread(posts: DataFrame, line: str = "line") -> DataFrame:
    """(author_id, posts, distinct_hashtags, tagged_share) over distinct posts.

    Posts and tags are de-duplicated before they are counted, so the author
    of a tenth of all posts is spread over many tasks.
    """
    tagged = F.coalesce(F.col(line).rlike(HASHTAG_PATTERN), F.lit(False))
    written = (
        posts.select("author_id", "post_id", tagged.alias("tagged")).distinct()
        .groupBy("author_id").agg(F.count(F.lit(1)).alias("posts"), F.count_if("tagged").alias("tagged"))
    )
    tags = hashtag_tokens(posts, line, "author_id").distinct().groupBy("author_id").agg(F.count(F.lit(1)).alias("tags"))
    return written.join(tags, "author_id", "left").select(
        "author_id", "posts", F.coalesce("tags", F.lit(0)).alias("distinct_hashtags"),
        (F.col("tagged") / F.col("posts")).alias("tagged_share"),
    )


def late_arrival_hashtags(posts: DataFrame, delay_minutes: int = 120, line: str = "line") -> DataFrame:
    """(hour_start, hashtags, dropped, dropped_share) per UTC hour of posting.

    A stream whose watermark trails the latest posting time by the delay
    drops a row once an earlier arrival was posted ``delay_minutes`` or more
    after the end of the row's hour.  The first such arrival is found per
    hour, so only one row per hour of the covered time is ever ordered.
    """
    delayed = F.floor((F.unix_micros("posted_at") - F.lit(delay_minutes * 60_000_000)) / F.lit(MICROS_PER_HOUR))
    closing = posts.groupBy((delayed - 1).alias("hour")).agg(F.min("ingested_at").alias("closed_at"))
    hours = posts.select(utc_hour("posted_at").alias("hour")).distinct().withColumn("closed_at", F.lit(None).cast("timestamp"))
    later = Window.orderBy("hour").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    closed = (
        closing.unionByName(hours).groupBy("hour").agg(F.min("closed_at").alias("closed_at"))
        .select("hour", F.min("closed_at").over(later).alias("closed_at"))
    )
    tags = spread(posts.filter(may_hold_hashtag(line)).select("posted_at", "ingested_at", line)).select(
        utc_hour("posted_at").alias("hour"), "ingested_at", F.size(hashtag_array(line)).alias("tags")
    )
    late = F.when(F.col("ingested_at") > F.col("closed_at"), F.col("tags")).otherwise(0)
    counts = tags.filter("tags > 0").join(closed, "hour").groupBy("hour").agg(
        F.sum("tags").alias("hashtags"), F.sum(late).alias("dropped")
    )
    return counts.select(
        hour_start("hour").alias("hour_start"), "hashtags", "dropped", (F.col("dropped") / F.col("hashtags")).alias("dropped_share")
    )


def approx_heavy_hashtags(posts: DataFrame, share: float = 0.001, line: str = "line") -> DataFrame:
    """Hashtags holding at least ``share`` of all hashtag occurrences.

    Counts come from the partially aggregated hash aggregate, and the total N
    is a scalar subquery over the same aggregate, which Spark plans once and
    reuses.  Counts are exact, so every reported estimate equals c(h).
    """
    counts = hashtag_counts(posts, line)
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(share)).select(
        "hashtag", F.col("count").alias("count_estimate")
    )


def hourly_hashtag_counts(posts: DataFrame, time_col: str = "posted_at", line: str = "line") -> DataFrame:
    """(hashtag, window_start, window_end, count) per UTC hour of event time."""
    tags = hashtag_tokens(posts, line, time_col)
    return (
        tags.groupBy("hashtag", F.window(time_col, "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select("hashtag", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count")
    )


def rising_hashtags(
    posts: DataFrame, time_col: str = "posted_at", line: str = "line", min_recent: int = 20, days: int = 7
) -> DataFrame:
    """Hashtag counts of the last ``days`` UTC days against the ``days`` before.

    The bounds are scalar subqueries over the posting times, compared with the
    time itself so that the scan can skip older files.  With the latest day D, recent
    counts days D-6..D, previous days D-13..D-7, and growth is
    recent / (previous + 1).  Only tags with ``recent >= min_recent`` are kept.
    """
    last_day = F.max(utc_day(time_col))
    start, middle = (posts.agg(day_start(F.date_sub(last_day, n * days - 1))).scalar() for n in (2, 1))
    tags = hashtag_tokens(posts.filter(F.col(time_col) >= start), line, time_col)
    recent = F.col(time_col) >= middle
    counts = tags.groupBy("hashtag").agg(
        F.count(F.when(recent, True)).alias("recent"),
        F.count(F.when(~recent, True)).alias("previous"),
    )
    return counts.filter(F.col("recent") >= min_recent).withColumn(
        "growth", F.col("recent") / (F.col("previous") + F.lit(1))
    )
