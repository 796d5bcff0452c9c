"""Money text to numbers.

Extracts carry money as text such as ``$1,234.00``, `` $7.00 ``, ``N/A`` or ``€59.00``. Two
parsers are offered, both pure column expressions that stay inside whole-stage codegen and
never raise, whatever the session's ANSI setting:

``whole``
    The as-written parse: remove every ``$`` and the surrounding blanks; text that is an
    optional sign, digits and an optional ``.`` with digits becomes its integer part,
    truncated toward zero, as ``int``. Anything else (thousands separators, exponents,
    currency words) or a value beyond 32-bit range is NULL. ``$59.99`` is 59, ``-$5.50`` is
    -5, ``$.50`` is 0, ``$1,200.00`` is NULL.
``exact``
    Remove every ``$`` and ``,`` and the surrounding blanks; a decimal number, exponent
    allowed, becomes ``decimal(12,2)`` rounded half away from zero. Anything else or a value
    too large for ``decimal(12,2)`` is NULL. ``$1,200.00`` is 1200.00, ``$1.005`` is 1.01.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of text accepted by the whole-unit parse: optional sign, digits, optional point.
# \z anchors at the very end; $ would also accept a trailing newline.
WHOLE_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"

# Shape of text accepted by the exact parse: a decimal number with an optional exponent.
EXACT_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

EXACT_TYPE = "decimal(12,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_currency(c: Column | str) -> Column:
    """Remove every ``$`` and nothing else; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"\$", "")


def whole_money(c: Column | str) -> Column:
    """Whole currency units as ``int`` (truncated toward zero), or NULL."""
    text = F.trim(strip_currency(c))
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    digits = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    units = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits))
    return F.when(text.rlike(WHOLE_TEXT), units.try_cast("int"))


def exact_money(c: Column | str) -> Column:
    """Exact amount as ``decimal(12,2)``, rounded half away from zero, or NULL."""
    text = F.trim(F.translate(_col(c), "$,", ""))
    return F.when(text.rlike(EXACT_TEXT), text.try_cast(EXACT_TYPE))


PARSERS = {"whole": whole_money, "exact": exact_money}


def money_parser(money: str):
    """The column parser for ``money`` (``whole`` or ``exact``)."""
    try:
        return PARSERS[money]
    except KeyError:
        raise ValueError(f"unknown money parse {money!r}; use 'whole' or 'exact'") from None


def whole_money_sql(x: str) -> str:
    """The whole-unit parse of SQL expression ``x``, written for DuckDB reference queries."""
    t = f"trim(replace({x}, '$', ''))"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST(regexp_extract({t}, '^([+-]?)', 1) || "
            f"coalesce(nullif(regexp_extract({t}, '^[+-]?([0-9]*)', 1), ''), '0') AS INTEGER) "
            f"END)")


def exact_money_sql(x: str) -> str:
    """The exact parse of SQL expression ``x``, written for DuckDB reference queries."""
    t = f"trim(replace(replace({x}, '$', ''), ',', ''))"
    return (f"(CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST({t} AS DECIMAL(12,2)) END)")
