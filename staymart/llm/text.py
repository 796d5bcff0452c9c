"""Column expressions over text. All run inside Spark's JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII white-space characters, as a set and as a pattern.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is.

    Text of one-byte characters takes the fast built-in; it changes nothing else there.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def split_words(text: Column) -> Column:
    """Runs of characters that are not ASCII white space; no words for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK_RUN), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once per row and use it any number of times in ``body``.

    Inside ``transform`` and ``filter`` an outer array is otherwise computed again for each
    element, which makes long texts quadratic.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def window_hashes(words: Column, size: int) -> Column:
    """A 64-bit hash of each run of ``size`` neighbouring words; none if there are fewer.

    ``words`` must be bound by :func:`let` or be a stored column.
    """
    def hashed(start: Column) -> Column:
        return F.xxhash64(*[F.get(words, start + k) for k in range(size)])

    return (F.when(F.size(words) < size, F.array().cast("array<bigint>"))
            .otherwise(F.transform(F.sequence(F.lit(0), F.size(words) - size), hashed)))
