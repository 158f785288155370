"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def differs(old, new) -> Column:
    """True when two values differ; NULL equals NULL and differs from any value.

    Text compares exactly: case, spaces, Unicode composition and '' versus
    NULL all count.
    """
    return ~_col(old).eqNullSafe(_col(new))


def any_differs(pairs: Sequence[tuple]) -> Column:
    """True when any (old, new) pair differs, position by position."""
    out = F.lit(False)
    for old, new in pairs:
        out = out | differs(old, new)
    return out


def changed_columns(pairs: Sequence[tuple], names: Sequence[str]) -> Column:
    """Comma-separated names of the pairs that differ, in the given order."""
    return F.concat_ws(",", *[F.when(differs(o, n), F.lit(name)) for (o, n), name in zip(pairs, names)])


def exact_encoding(columns: Sequence) -> Column:
    """An injective text encoding of a row's values, position by position.

    Each value is written as ``N`` for NULL or ``V<length>:<text>``, so no two
    different rows, including a value moving between columns or NULL versus
    '', ever encode alike.
    """
    parts = []
    for c in columns:
        v = _col(c).cast("string")
        parts.append(F.when(v.isNull(), F.lit("N")).otherwise(
            F.concat(F.lit("V"), F.length(v).cast("string"), F.lit(":"), v)))
    return F.concat(*parts) if parts else F.lit("")


def row_fingerprint(columns: Sequence) -> Column:
    """A 64-bit fingerprint of the tracked attributes of a row.

    It hashes the exact encoding, so NULLs and positions count (Spark's own
    multi-column hashes skip NULLs).  Equal fingerprints are confirmed by an
    exact comparison where a decision depends on them.
    """
    return F.xxhash64(exact_encoding(columns))


def month_key(ts) -> Column:
    """Calendar month 1 to 12; the same month of different years pools."""
    return F.month(_col(ts))


def year_month_key(ts) -> Column:
    """``yyyymm`` of a timestamp, joining the calendar month dimension."""
    c = _col(ts)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def load_timestamp(as_of) -> Column:
    """A time-zone-free timestamp literal (the run's load time, a cut-off, ...).

    It is built from text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    if isinstance(as_of, dt.datetime):
        text = as_of.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(as_of, dt.date):
        text = f"{as_of.isoformat()} 00:00:00"
    else:
        text = str(as_of)
    return F.lit(text).cast("timestamp_ntz")


def equals_ignore_case(column, value: str) -> Column:
    """``upper(column) = upper(value)``; nothing else is normalised."""
    return F.upper(_col(column)) == F.upper(F.lit(value))
