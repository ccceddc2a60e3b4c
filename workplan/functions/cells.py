"""Reading typed sheet cells.

A sheet row is ``array<struct<kind, text, number, ts>>``; element ``i`` is
column ``i + 1``. ``kind`` is one of ``blank``, ``text``, ``number``, ``date``,
``bool`` or ``error``.

Helpers come in two forms: ``*_sql`` functions take and return Spark SQL
expression text, and the plain names wrap that text in a Column. Building the
expression as text and parsing it once in the JVM keeps plan construction
cheap even for long CASE chains; the result is the same Catalyst expression
and runs in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal as typed into a cell: optional sign, digits with an optional
# dot, Unicode white space around it.
PLAIN_DECIMAL = r"^(?U)\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$"

# Largest magnitude below which an integral double prints as a whole number.
_INTEGRAL_LIMIT = "1e15"


def _lit(s: str) -> str:
    """A SQL string literal."""
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def cell_sql(cells: str, col_no: int) -> str:
    """The cell at 1-based column ``col_no``; null when the row is shorter."""
    return f"get({cells}, {col_no - 1})"


def blank_sql(c: str) -> str:
    """True for a missing cell, a null cell, kind ``blank`` or empty text."""
    return (
        f"({c} IS NULL OR {c}.kind IS NULL OR {c}.kind = 'blank' "
        f"OR ({c}.kind = 'text' AND coalesce({c}.text, '') = ''))"
    )


def number_text_sql(x: str) -> str:
    """A number as text, integral values without a trailing ``.0``.

    Between 1e-4 and 1e16 numbers print positionally (``12345678.5``, not
    ``1.23456785E7``): the double's shortest digits go through an exact
    decimal and lose trailing zeros.
    """
    return (
        f"CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN NOT isnan({x}) AND abs({x}) < {_INTEGRAL_LIMIT} AND {x} = floor({x}) "
        f"THEN CAST(CAST({x} AS BIGINT) AS STRING) "
        f"WHEN NOT isnan({x}) AND abs({x}) >= 1e-4 AND abs({x}) < 1e16 "
        f"THEN regexp_replace(CAST(CAST({x} AS DECIMAL(38,18)) AS STRING), '0+$', '') "
        f"ELSE CAST({x} AS STRING) END"
    )


def text_sql(c: str) -> str:
    """A non-blank cell as text; null when blank.

    Numbers print without a trailing ``.0``, dates as ``yyyy-MM-dd HH:mm:ss``
    and booleans as ``True``/``False``.
    """
    return (
        f"CASE WHEN {blank_sql(c)} THEN NULL "
        f"WHEN {c}.kind = 'number' THEN {number_text_sql(c + '.number')} "
        f"WHEN {c}.kind = 'date' THEN date_format({c}.ts, 'yyyy-MM-dd HH:mm:ss') "
        f"WHEN {c}.kind = 'bool' AND lower({c}.text) IN ('true', 'false') THEN initcap(lower({c}.text)) "
        f"ELSE {c}.text END"
    )


def plain_decimal_sql(t: str) -> str:
    """Text holding a plain decimal as double, else null."""
    p = _lit(PLAIN_DECIMAL)
    return f"CASE WHEN coalesce({t} RLIKE {p}, false) THEN try_cast(regexp_extract({t}, {p}, 1) AS DOUBLE) END"


def finite_sql(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != double('inf'))"


def hours_sql(c: str) -> str:
    """A cell read as hours: a finite number, or text holding a plain decimal."""
    return (
        f"CASE WHEN {c}.kind = 'number' THEN CASE WHEN {finite_sql(c + '.number')} THEN {c}.number END "
        f"WHEN {c}.kind = 'text' THEN {plain_decimal_sql(c + '.text')} END"
    )


def hours_state_sql(c: str) -> str:
    """``blank`` for a blank or NaN cell, ``bad`` when unreadable, else ``ok``."""
    return (
        f"CASE WHEN {blank_sql(c)} THEN 'blank' "
        f"WHEN {c}.kind = 'number' AND isnan({c}.number) THEN 'blank' "
        f"WHEN ({hours_sql(c)}) IS NOT NULL THEN 'ok' ELSE 'bad' END"
    )


# Column forms -------------------------------------------------------------

def cell(cells: str, col_no: int) -> Column:
    return F.expr(cell_sql(cells, col_no))


def is_blank(c: str) -> Column:
    return F.expr(blank_sql(c))


def cell_text(c: str) -> Column:
    return F.expr(text_sql(c))


def number_text(x: str) -> Column:
    return F.expr(number_text_sql(x))


def plain_decimal(t: str) -> Column:
    return F.expr(plain_decimal_sql(t))


def cell_hours(c: str) -> Column:
    return F.expr(hours_sql(c))


def hours_state(c: str) -> Column:
    return F.expr(hours_state_sql(c))


def null_non_finite(x: str) -> Column:
    """NaN and +-infinity become null; other values pass through."""
    return F.expr(f"CASE WHEN {finite_sql(x)} THEN {x} END")
