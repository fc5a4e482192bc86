"""Declared schemas of the input tables and readers that never infer a schema.

Each table is one Parquet dataset ``<root>/<name>.parquet`` (a file or a
folder of part files).  Readers always pass the declared schema, so a file
with a drifted schema fails instead of silently changing column types, and
Spark prunes the scan to the columns a query actually uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "posts": (
        "post_id BIGINT, author_id BIGINT, posted_at TIMESTAMP, ingested_at TIMESTAMP, "
        "lang STRING, line STRING"
    ),
    "car_facts": "fact_id BIGINT, received_at TIMESTAMP, source_file STRING, json_line STRING",
    "attr_dim": "attr_key STRING, attr_value STRING",
    "readings": "reading_id BIGINT, batch_id BIGINT, taken_at TIMESTAMP, col0 DOUBLE, col1 DOUBLE",
    "reading_lines": "line_id BIGINT, file_name STRING, line STRING",
    "plane_points": "point_id BIGINT, request_id BIGINT, real_part DOUBLE, imag_part DOUBLE",
    "grid_specs": "grid_id BIGINT, n INT, re_lo DOUBLE, re_hi DOUBLE, im_lo DOUBLE, im_hi DOUBLE",
    "word_tallies": "word STRING, count INT",
}

def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
