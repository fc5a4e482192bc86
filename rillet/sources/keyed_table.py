"""A keyed result table that is updated in place by merges, with exactly-once commits.

Plain Parquet folders cannot update rows.  So the rows are dealt to parts by a
hash of their key, and a merge writes new versions of the parts that it changes
only: ``<path>/version=<n>/part=<p>/``.  ``<path>/_commits/`` is a small Parquet
log with one row per merge (``version``, ``merge_id`` and the ``parts``
written).  A merge writes its parts first and only then logs the commit; the
table consists of the last committed version of each part.

A merge whose ``merge_id`` is already in the log is skipped, which makes
re-running a micro-batch after a failure, or applying the same increment
twice, a no-op.  Parts are read back from files, so lineage never grows across
merges.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_SCHEMA = "version BIGINT, merge_id STRING, parts ARRAY<INT>"
#: Parts of a table; one that outgrows them needs more, so that small merges stay small.
PARTS = 16


class KeyedTable:
    """``parts`` is fixed when the table is first written; a table without a key has a single part."""

    def __init__(self, spark: SparkSession, path: str, key: list[str], schema: str, parts: int = PARTS):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.schema = schema
        self.parts = parts if key else 1
        self._made: set[tuple[int, int]] = set()

    # -- commit log --------------------------------------------------------
    def _commits_path(self) -> str:
        return os.path.join(self.path, "_commits")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._commits_path())
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # no commit yet

    def _version_path(self, version: int) -> str:
        return os.path.join(self.path, f"version={version:012d}")

    def written_parts(self) -> dict[int, int]:
        """The last version of each part: one entry per part at most."""
        log = self._commits()
        if log is None:
            return {}
        last = log.select("version", F.explode("parts").alias("part")).groupBy("part").agg(F.max("version").alias("version"))
        return {r["part"]: r["version"] for r in last.collect()}

    # -- reading -----------------------------------------------------------
    def _part(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.parts)).cast("int") if self.key else F.lit(0)

    def _read(self, parts: set[int] | None = None) -> DataFrame:
        versions: dict[int, list[int]] = {}
        for part, version in self.written_parts().items():
            if parts is None or part in parts:
                versions.setdefault(version, []).append(part)
        reader = self.spark.read.schema(f"{self.schema}, part INT")
        found = [reader.parquet(self._version_path(v)).where(F.col("part").isin(own)).drop("part") for v, own in sorted(versions.items())]
        return reduce(DataFrame.unionByName, found) if found else self.spark.createDataFrame([], self.schema)

    def current(self) -> DataFrame:
        """The latest committed table (empty before the first merge)."""
        return self._read()

    def parts_of(self, keys: DataFrame) -> DataFrame:
        """The rows of the parts in which rows with these keys lie, if there are any."""
        return self._read({r[0] for r in keys.select(self._part()).distinct().collect()})

    def applied(self, merge_id: str) -> bool:
        log = self._commits()
        return log is not None and log.filter(F.col("merge_id") == merge_id).limit(1).count() > 0

    def written_by_others(self, prefix: str) -> bool:
        """Whether a merge is committed whose id does not start with ``prefix``."""
        log = self._commits()
        return log is not None and log.filter(~F.col("merge_id").startswith(prefix)).limit(1).count() > 0

    # -- writing -----------------------------------------------------------
    def _commit(self, rows: DataFrame, parts: set[int], merge_id: str) -> None:
        """Let ``rows`` be the whole content of ``parts``."""
        log = self._commits()
        last = log.agg(F.max("version")).first()[0] if log is not None else None
        version = 0 if last is None else last + 1
        dealt = rows.withColumn("part", self._part()).hint("rebalance", F.col("part"))
        dealt.write.mode("overwrite").partitionBy("part").parquet(self._version_path(version))
        entry = self.spark.createDataFrame([(version, merge_id, sorted(parts))], _COMMIT_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._commits_path())
        self._made |= {(version, part) for part in parts}

    def _merge(self, updates: DataFrame, merge_id: str, combine) -> bool:
        if self.applied(merge_id):
            return False
        updates = updates.persist()
        try:
            parts = {r[0] for r in updates.select(self._part()).distinct().collect()}
            self._commit(combine(self._read(parts), updates), parts, merge_id)
        finally:
            updates.unpersist()
        return True

    def replace_rows(self, updates: DataFrame, merge_id: str) -> bool:
        """Upsert: rows of ``updates`` replace the rows with the same key."""
        def combine(own: DataFrame, new: DataFrame) -> DataFrame:
            return own.join(new.select(*self.key), self.key, "left_anti").unionByName(new.select(*own.columns))

        return self._merge(updates, merge_id, combine)

    def add_counts(self, increments: DataFrame, value: str, merge_id: str) -> bool:
        """Upsert by addition: ``value`` of new keys is inserted, of old keys added; a key whose sum is 0 goes."""
        def combine(own: DataFrame, new: DataFrame) -> DataFrame:
            both = own.unionByName(new.select(*own.columns))
            return both.groupBy(*self.key).agg(F.sum(value).cast("bigint").alias(value)).where(F.col(value) != 0).select(*own.columns)

        return self._merge(increments, merge_id, combine)

    def remove_rows(self, keys: DataFrame, merge_id: str) -> bool:
        """Remove all rows with these keys."""
        return self._merge(keys.select(*self.key), merge_id, lambda own, gone: own.join(gone, self.key, "left_anti"))

    def drop_replaced(self) -> list[str]:
        """Delete the versions of parts that this object wrote and has replaced since.

        Returns the folders of other replaced versions, which it leaves to their owner.
        """
        log, last, left = self._commits(), self.written_parts(), []
        if log is None:
            return left
        for version, part in log.select("version", F.explode("parts")).distinct().collect():  # a row for each part of each merge
            folder = os.path.join(self._version_path(version), f"part={part}")
            if last[part] == version:
                continue
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            files = path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
            if (version, part) in self._made:
                files.delete(path, True)
            elif files.exists(path):
                left.append(folder)
        return left

    def replace_all(self, table: DataFrame, merge_id: str) -> bool:
        """Make ``table`` the whole content."""
        if self.applied(merge_id):
            return False
        columns = self.spark.createDataFrame([], self.schema).columns
        self._commit(table.select(*columns), set(range(self.parts)), merge_id)
        return True
