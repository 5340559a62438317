"""Scalar column helpers: table names, byte text, Java-style splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LONG_MAX = 9223372036854775807

# The five cell types of a wide-column change log: one put and four delete markers.
CELL_TYPES = ["Put", "Delete", "DeleteColumn", "DeleteFamily", "DeleteFamilyVersion"]


def namespace_of(table_name: Column | str) -> Column:
    """Namespace part of ``namespace:name``; a name without colon is in ``default``."""
    c = F.col(table_name) if isinstance(table_name, str) else table_name
    return F.when(F.instr(c, ":") > 0, F.substring_index(c, ":", 1)).otherwise(F.lit("default"))


def table_of(table_name: Column | str) -> Column:
    """Table part of ``namespace:name`` (everything after the first colon)."""
    c = F.col(table_name) if isinstance(table_name, str) else table_name
    return F.when(F.instr(c, ":") > 0, F.substring(c, F.instr(c, ":") + 1, F.lit(1 << 30))).otherwise(c)


def utf8_text(c: Column | str) -> Column:
    """Bytes as UTF-8 text, each invalid byte sequence replaced by U+FFFD."""
    c = F.col(c) if isinstance(c, str) else c
    return F.make_valid_utf8(c)


def utf8_bytes(c: Column | str) -> Column:
    """The UTF-8 bytes of a string."""
    c = F.col(c) if isinstance(c, str) else c
    return F.encode(c, "UTF-8")


def java_split(c: Column | str, sep: str) -> Column:
    """Split like ``String.split(sep)`` in Java: trailing empty tokens are dropped.

    An empty line gives one empty token and a line made only of separators gives
    none; empty tokens in the middle are kept.  ``sep`` is a literal separator.
    """
    c = F.col(c) if isinstance(c, str) else c
    pattern = _regex_literal(sep)
    stripped = F.regexp_replace(c, rf"({pattern})+\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def _regex_literal(s: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in s)
