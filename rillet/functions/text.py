"""Tokenising post text with Spark's own string expressions.

A token is a maximal run of characters that are not whitespace, taken from
the lower-cased line.  "Whitespace" is the set of 29 code points that
Python's ``str.split()`` treats as separators; the zero-width space U+200B is
deliberately *not* among them.  Punctuation stays attached to its word and a
hashtag is any token whose first character is ``#``.

Everything here builds :class:`~pyspark.sql.Column` expressions, so the work
stays inside the JVM (whole-stage code generation, no Python workers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The separator code points, as inclusive ranges: U+0009-U+000D, U+001C-U+0020,
# U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_RANGES = (
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2028), (0x2029, 0x2029), (0x202F, 0x202F),
    (0x205F, 0x205F), (0x3000, 0x3000),
)

WHITESPACE_CHARS = "".join(
    chr(c) for lo, hi in WHITESPACE_RANGES for c in range(lo, hi + 1)
)


def _class_body() -> str:
    parts = []
    for lo, hi in WHITESPACE_RANGES:
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "".join(parts)


# Regular expressions understood alike by Java (Spark) and RE2 (DuckDB).
SEPARATOR_CLASS = f"[{_class_body()}]"
SEPARATOR_RUN = SEPARATOR_CLASS + "+"
TOKEN_PATTERN = f"[^{_class_body()}]+"


def lower_line(line: Column | str) -> Column:
    """Lower-case with the Unicode default full mapping (final sigma included)."""
    return F.lower(F.col(line) if isinstance(line, str) else line)


def split_pieces(line: Column | str) -> Column:
    """The lower-cased line cut at separator runs.

    Leading or trailing separators (and an empty line) leave empty strings at
    the ends of the array; callers drop them.  Splitting is about twice as
    fast as extracting every token match with ``regexp_extract_all``.
    """
    return F.split(lower_line(line), SEPARATOR_RUN)


def explode_tokens(df: DataFrame, line: str, token: str, *keep: str) -> DataFrame:
    """One row per token occurrence of ``line``, carrying the ``keep`` columns.

    Null, empty and blank lines give no rows.  The explode runs before the
    empty-piece filter so that both stay in one code-generated stage.
    """
    return (
        df.select(*keep, F.explode(split_pieces(line)).alias(token))
        .filter(F.col(token) != "")
    )


# A hashtag token: '#' at the start of the line or after a separator, then
# every non-separator character up to the next separator.
HASHTAG_PATTERN = f"(?:^|(?<=[{_class_body()}]))#[^{_class_body()}]*"


def hashtag_array(line: Column | str) -> Column:
    """Array of the hashtag tokens of a line, in order, repeats kept.

    Extracting only the tokens that start with '#' avoids building the array
    of all tokens of a long line when just its hashtags are needed.
    """
    return F.regexp_extract_all(lower_line(line), F.lit(HASHTAG_PATTERN), 0)


def is_hashtag(token: Column | str) -> Column:
    """True for tokens whose first character is '#', kept whole ('#' alone too)."""
    return (F.col(token) if isinstance(token, str) else token).startswith("#")


def may_hold_hashtag(line: Column | str) -> Column:
    """Cheap row filter run before tokenising: a line without '#' has no hashtag."""
    return (F.col(line) if isinstance(line, str) else line).contains("#")


def python_tokens(line: str | None) -> list[str]:
    """Pure-Python statement of the same rule, used by row and table functions."""
    if line is None:
        return []
    return line.lower().split()


# The same lower-casing written for DuckDB, whose lower() maps 'İ' to a bare
# 'i' and never produces the final sigma: the two special cases of the
# Unicode default mapping are applied first ('İ' -> 'i' + U+0307, and a capital
# sigma that ends a word -> 'ς'), then lower() does the rest.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'.:\x{b7}\x{2019}"
_FINAL_SIGMA = f"([{_CASED}][{_IGNORABLE}]*)\u03a3([{_IGNORABLE}]*)([^{_CASED}{_IGNORABLE}]|$)"


def duckdb_lower(expr: str) -> str:
    """SQL text (DuckDB) lower-casing ``expr`` by the Unicode default full mapping."""
    dotted = f"replace({expr}, '\u0130', 'i\u0307')"
    pattern = _FINAL_SIGMA.replace("'", "''")
    final = f"regexp_replace({dotted}, '{pattern}', '\\1\u03c2\\2\\3', 'g')"
    return f"lower({final})"


def duckdb_tokens(expr: str) -> str:
    """SQL text (DuckDB): the list of tokens of ``expr`` (empty pieces included)."""
    return f"string_split_regex({duckdb_lower(expr)}, '{SEPARATOR_RUN}')"
