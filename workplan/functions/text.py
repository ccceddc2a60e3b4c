"""Names, keys and numbers."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Leading or trailing Unicode white space, including the information
# separators U+001C..U+001F that Python's str.strip() also removes.
EDGE_SPACE = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"

# Defaults written when a plan leaves a cell blank.
DEFAULT_DESCRIPTION = "Không có mô tả công việc"
DEFAULT_LOCATION = "Không có nơi làm việc"

# Object store bucket prefix that request paths may carry.
BUCKET_PREFIX = "plan-store/"


def _lit(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_space_sql(s: str) -> str:
    return f"regexp_replace({s}, {_lit(EDGE_SPACE)}, '')"


def clean_name_sql(s: str) -> str:
    """Stripped assignee name; null when empty or ``none`` in any case."""
    t = strip_space_sql(s)
    return f"CASE WHEN {t} = '' OR lower({t}) = 'none' THEN NULL ELSE {t} END"


def round2_sql(x: str) -> str:
    """Round a double to 0.01 like Python's ``round(x, 2)``.

    The JDK formats the exact binary value half-even, which is what Python
    does; ``round``/``bround`` work on the decimal expansion instead.
    """
    return f"CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) THEN try_cast(replace(format_number({x}, 2), ',', '') AS DOUBLE) END"


def exact_hours_sql(x: str) -> str:
    """A double hours value as an exact decimal for summing (non-finite as null)."""
    return f"CAST(CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != double('inf') THEN {x} END AS DECIMAL(28,6))"


def clean_name(s: str) -> Column:
    return F.expr(clean_name_sql(s))


def strip_space(s: str) -> Column:
    return F.expr(strip_space_sql(s))


def object_key(path: str, bucket: str = BUCKET_PREFIX) -> Column:
    """Text after the last ``bucket`` occurrence; unchanged if absent."""
    return F.expr(f"substring_index({path}, {_lit(bucket)}, -1)")


def base_name(path: str) -> Column:
    return F.expr(f"substring_index({path}, '/', -1)")


def round2(x: str) -> Column:
    return F.expr(round2_sql(x))


def exact_hours(x: str) -> Column:
    return F.expr(exact_hours_sql(x))


def to_total(x: str) -> Column:
    """A decimal sum of hours as the reported ``decimal(28,2)``."""
    return F.expr(f"CAST({x} AS DECIMAL(18,2))")


@F.pandas_udf(T.StringType())
def nfc_casefold(s: pd.Series) -> pd.Series:
    """Composed Unicode form, lower-cased: a key for case-insensitive names."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v).lower())


def session_id_for(event_id: Column) -> Column:
    """Repeatable UUID-shaped text derived from a login event id.

    It identifies the session row and is not a credential.
    """
    h = F.sha2(F.concat(F.lit("session:"), event_id.cast("string")), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
