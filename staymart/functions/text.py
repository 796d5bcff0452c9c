"""Text normalisation and parsing of the list-like text columns, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Commas that separate brace-list items: those outside double-quoted items.
COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'

# A word in review text: a maximal run of Unicode letters.
WORD = r"\p{L}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_city(c: Column | str = "city") -> Column:
    """City as compared across extracts: surrounding blanks trimmed, lower-cased."""
    return F.lower(F.trim(_col(c)))


def norm_flag(c: Column | str) -> Column:
    """A ``t``/``f`` flag trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def amenity_items(c: Column | str = "amenities") -> Column:
    """Items of brace-list text such as ``{TV,"Cable TV",Wifi}`` as an array of strings.

    The outer braces are removed, the text is split at commas outside double quotes, and
    each item loses its surrounding blanks and double quotes; empty items are dropped.
    """
    inner = F.regexp_replace(_col(c), r"^\{|\}\z", "")
    items = F.transform(F.split(inner, COMMA_OUTSIDE_QUOTES),
                        lambda x: F.regexp_replace(x, r'^[ "]+|[ "]+\z', ""))
    return F.filter(items, lambda x: x != "")


def verification_items(c: Column | str = "host_verifications") -> Column:
    """Methods of list text such as ``['email', 'phone']`` as an array of strings.

    The outer brackets are removed, the text is split at commas and each item loses its
    surrounding blanks and single quotes. Empty items and the whole value ``None`` give
    nothing.
    """
    col = _col(c)
    inner = F.regexp_replace(col, r"^\[|\]\z", "")
    items = F.transform(F.split(inner, ","),
                        lambda x: F.regexp_replace(x, r"^[ ']+|[ ']+\z", ""))
    kept = F.filter(items, lambda x: x != "")
    return F.when(col == "None", F.array().cast("array<string>")).otherwise(kept)


def words(c: Column | str = "comments") -> Column:
    """Lower-cased words of a text: maximal runs of Unicode letters."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD), 0), F.lower)


def display_null(c: Column | str) -> Column:
    """Text of a value, with NULL shown as ``NULL``."""
    return F.coalesce(_col(c).cast("string"), F.lit("NULL"))
