"""Hashtags that belong together: topics, found by passing labels along links, and sets that many posts use."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.text import hashtag_array, may_hold_hashtag
from rillet.operators.hashtags import HASHTAG_AUTHOR_REACH_SQL, RELATED_HASHTAGS_SQL, hashtag_tokens, related_hashtags
from rillet.sources.workspace import stored

ROUNDS = 10


def _rounds_sql(rounds: int) -> str:
    """One common table expression for each round of labels."""
    return "".join(f""",
t{i + 1} AS MATERIALIZED (SELECT hashtag, topic FROM (SELECT e.hashtag, topic, count(*) AS n FROM e JOIN t{i} ON t{i}.hashtag = e.linked GROUP BY ALL)
       QUALIFY row_number() OVER (PARTITION BY hashtag ORDER BY n DESC, topic) = 1)""" for i in range(rounds))


# Reference SQL (DuckDB) over a view ``posts``.
HASHTAG_TOPICS_SQL = f"""
WITH r AS MATERIALIZED ({RELATED_HASHTAGS_SQL}), u AS MATERIALIZED ({HASHTAG_AUTHOR_REACH_SQL}),
e AS MATERIALIZED (SELECT hashtag, related AS linked FROM r UNION SELECT related, hashtag FROM r UNION SELECT hashtag, hashtag FROM u),
t0 AS (SELECT hashtag, hashtag AS topic FROM u){_rounds_sql(ROUNDS)}
SELECT hashtag, topic, posts FROM t{ROUNDS} JOIN u USING (hashtag)
"""


def spread_labels(links: DataFrame, rounds: int) -> DataFrame:
    """(node, label) after ``rounds`` in which every node takes the label that most of its links have.

    ``links`` has ``node`` and ``linked``, each link in both directions and one
    from every node to itself.  Labels start as the nodes; ties go to the
    smaller one.  Votes are counted before they are compared, so a node with
    very many links sends one row per label and task.  Labels are stored after
    each round, which keeps lineage short.
    """
    labels = links.where("node = linked").select("node", F.col("node").alias("label"))
    for _ in range(rounds):
        votes = links.join(labels.toDF("linked", "label"), "linked").groupBy("node", "label").agg(F.count(F.lit(1)).alias("n"))
        best = votes.groupBy("node").agg(F.min(F.struct(-F.col("n"), "label"))["label"].alias("label"))
        labels = stored(best, "labels")
    return labels


def hashtag_topics(posts: DataFrame, line: str = "line", rounds: int = ROUNDS) -> DataFrame:
    """(hashtag, topic, posts): two hashtags are linked if one is among the five most related to the other."""
    uses = stored(hashtag_tokens(posts, line, "post_id").distinct().groupBy("hashtag").agg(F.count(F.lit(1)).alias("posts")), "uses")
    related = related_hashtags(posts, line=line).select("hashtag", "related")
    links = related.unionByName(related.toDF("related", "hashtag")).unionByName(uses.select("hashtag", F.col("hashtag").alias("related")))
    topics = spread_labels(stored(links.distinct().toDF("node", "linked"), "links"), rounds)
    return topics.toDF("hashtag", "topic").join(uses, "hashtag")


def frequent_hashtag_sets(posts: DataFrame, one_in: int = 200, least_posts: int = 3, least_size: int = 3, line: str = "line") -> DataFrame:
    """(hashtags, size, posts, share): sets that at least one in ``one_in`` tagged posts, and ``least_posts``, use together.

    Patterns grow on projections of the posts to the hashtags that are frequent
    beside those already chosen, each in a task of its own, so no set is counted
    that has an infrequent part.
    """
    tags = F.array_distinct(hashtag_array(line)).alias("items")
    tagged = posts.filter(may_hold_hashtag(line)).select("post_id", tags).where(F.size("items") > 0)
    tagged = stored(tagged.groupBy("post_id").agg(F.any_value("items").alias("items")).select("items"), "tagged-posts")
    total = tagged.count()
    needed = max(least_posts, -(-total // one_in))
    # Half a post less, so that rounding cannot lose sets at the limit.
    model = FPGrowth(minSupport=min(1.0, (needed - 0.5) / max(total, 1)), minConfidence=1.0).fit(tagged)
    found = model.freqItemsets.where((F.size("items") >= least_size) & (F.col("freq") >= needed))
    return found.select(
        F.array_join(F.array_sort("items"), " ").alias("hashtags"), F.size("items").alias("size"), F.col("freq").alias("posts"), (F.col("freq") / total).alias("share")
    )
