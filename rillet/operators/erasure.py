"""Erasing authors from stored posts and from the hashtag counts made of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.operators.hashtags import hashtag_counts
from rillet.sources.keyed_table import KeyedTable


def erase_authors(posts: KeyedTable, counts: KeyedTable, authors: DataFrame, request_id: str) -> list[str]:
    """Take all posts of ``authors`` (``author_id``) out of both tables, and delete the versions that held them.

    ``posts`` has the key ``author_id``, so only the parts that hold these
    authors are read and written.  Their hashtags are subtracted from
    ``counts`` (``hashtag``, ``count``); a hashtag that nobody else used goes.
    Repeat a request that was interrupted under the same ``request_id``: what
    it already did is not done twice.  Erasing the same authors under a new id
    removes what they have posted since.

    Only versions that these two objects wrote are deleted.  The folders of
    older ones, which still hold the authors, are returned for their owner to delete.
    """
    authors = authors.select("author_id").distinct()
    theirs = posts.parts_of(authors).join(authors, "author_id", "left_semi")
    counts.add_counts(hashtag_counts(theirs).withColumn("count", -F.col("count")), "count", request_id)
    posts.remove_rows(authors, request_id)
    return posts.drop_replaced() + counts.drop_replaced()
