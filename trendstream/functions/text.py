"""String maps and printable report lines, all as built-in column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of a token: space, tab, carriage return and line feed.  Every
# other character, other white space included, belongs to a token.
TOKEN_SEPARATORS = "[ \t\r\n]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def append_suffix(c: str | Column, suffix: str = "!!!") -> Column:
    """Append ``suffix``; a null value stays null (``concat`` is null-strict)."""
    return F.concat(_col(c), F.lit(suffix))


def tag_line(component: str | Column, message: str | Column) -> Column:
    """Label a message with the component that produced it: ``component: message``."""
    return F.concat(_col(component), F.lit(": "), _col(message))


def tokens(text: str | Column) -> Column:
    """Array of the maximal runs of non-separator characters; empty runs dropped.

    Case, punctuation, other white space and Unicode form are kept as they are.
    """
    parts = F.split(_col(text), TOKEN_SEPARATORS)
    return F.filter(parts, lambda t: t != F.lit(""))


def counts_line(label: str | Column, entries: Column) -> Column:
    """``label:[k=v, k=v]`` from an array of (key, count) structs already in print order."""
    body = F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), e["count"].cast("string"))),
        ", ",
    )
    return F.concat(_col(label), F.lit(":["), body, F.lit("]"))


def ranking_line(entries: Column, fields: Sequence[str]) -> Column:
    """``[[a|1|9], [b|2|9]]``: each entry's fields joined by '|' inside brackets.

    ``entries`` is an array of structs in rank order; every field is printed
    as stored.
    """
    def one(e: Column) -> Column:
        parts = [F.coalesce(e[f].cast("string"), F.lit("null")) for f in fields]
        return F.concat(F.lit("["), F.concat_ws("|", *parts), F.lit("]"))

    return F.concat(F.lit("["), F.array_join(F.transform(entries, one), ", "), F.lit("]"))
