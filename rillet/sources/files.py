"""File sources and sinks: text folders, headerless CSV folders, named tables.

CSV settings are chosen so that what is written reads back equal: an empty
string is written quoted (``""``) while a null is written as an unquoted empty
field; quotes are doubled (RFC 4180) rather than backslash-escaped; leading
and trailing spaces are kept; values may span lines.  Reading is strict
(``FAILFAST``): a malformed line stops the job instead of turning into nulls.

Text values that span lines force ``multiLine`` reading, which reads each CSV file
in one task; writers therefore keep the partitioning of the data they write,
so a large table lands as many files and reads back in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_WRITE_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

CSV_READ_OPTIONS = {
    "header": "false",
    "quote": '"',
    "escape": '"',
    # An unquoted empty field comes back from the parser as this marker and is
    # turned into null; a quoted empty field stays an empty string.
    "nullValue": "\u0000null\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "mode": "FAILFAST",
}


def _read_options(schema: str) -> dict[str, str]:
    """Only text can span lines; files of numbers alone stay splittable."""
    return {**CSV_READ_OPTIONS, "multiLine": str("STRING" in schema.upper()).lower()}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", delimiter: str = ",") -> None:
    """Write ``df`` as a headerless CSV folder that :func:`read_csv` reads back equal."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS, sep=delimiter).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str, delimiter: str = ",") -> DataFrame:
    """Read a headerless CSV folder with a declared schema; malformed lines fail."""
    return spark.read.schema(schema).options(**_read_options(schema), sep=delimiter).csv(path)


def write_text(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    """Write one string column as a text folder, cut at every line break; nulls are skipped.

    A line break (LF, CR LF or CR) at the very end of a value closes its last
    line and opens no further one.
    """
    value = F.regexp_replace(F.col(column), r"(?:\r\n|\r|\n)\z", "")
    df.select(F.explode(F.split(value, r"\r\n|\r|\n", -1)).alias("value")).write.mode(mode).text(path)


def read_text(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Read a text folder as one row per physical line (LF, CR LF or lone CR).

    Lines are taken whole: no delimiter inside a line splits it, so JSON
    records holding ``|`` or ``,`` arrive intact.
    """
    return spark.read.schema(f"`{column}` STRING").text(path)


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """A JSON-lines folder as whole records in a ``json_line`` column."""
    return read_text(spark, path, "json_line")


def register_csv_table(spark: SparkSession, name: str, path: str, schema: str) -> None:
    """Declare a temporary table ``name`` over a headerless CSV folder.

    The table is declared with DDL, as a catalog entry with a fixed schema,
    so later queries read it by name (``spark.table(name)`` or SQL).
    """
    options = ", ".join(
        f"{key} '{_sql_escape(value)}'" for key, value in {**_read_options(schema), "path": path}.items()
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` ({schema}) USING csv OPTIONS ({options})")


def append_csv(df: DataFrame, path: str) -> None:
    """Append ``df`` to a CSV sink folder; returns once the write has committed."""
    write_csv(df, path, mode="append")


def _sql_escape(value: str) -> str:
    return (
        value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n")
        .replace("\r", "\\r").replace("\u0000", "\\u0000")
    )
