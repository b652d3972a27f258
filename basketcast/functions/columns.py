"""Reusable column expressions.

Everything here returns a ``Column`` made of built-in Spark expressions, so the
operators that use them stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | str) -> Column:
    """A ``timestamp_ntz`` literal, independent of any time zone.

    Built from its text, since a Python ``datetime`` literal would pass
    through the process's and the session's time zones on its way in.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def hour_floor(ts: str | Column) -> Column:
    """The ``timestamp_ntz`` at the start of the hour of ``ts``, without time zones."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def date_literal(value: dt.date | str) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, as a bigint (0 for none)."""
    return F.count_if(cond).cast("long")


def sum_where(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over the rows where ``cond`` holds, 0 for none."""
    return F.coalesce(F.sum(F.when(cond, _col(value))), F.lit(0)).cast("long")


def ratio_2dp(num: str | Column, den: str | Column) -> Column:
    """``num / den`` rounded half up to two decimals, computed exactly.

    Uses integer arithmetic, ``floor((200 n + d) / (2 d)) / 100``, so no double
    rounding can move a value across a half-cent boundary. Requires ``num >= 0``
    and ``den > 0``; callers guard the zero case.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scaled = F.call_function("div", n * 200 + d, d * 2)
    return scaled.cast("double") / 100.0


def ratio_2dp_or(num: str | Column, den: str | Column, default: float = -1.0) -> Column:
    """``ratio_2dp(num, den)``, or ``default`` when ``den`` is 0."""
    return F.when(_col(den) > 0, ratio_2dp(num, den)).otherwise(F.lit(float(default)))


def day_index(ts: str | Column, origin: dt.date | str) -> Column:
    """Whole calendar days from ``origin`` to the date of ``ts``; hours do not matter."""
    return F.datediff(F.to_date(_col(ts)), date_literal(origin))


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar days between the dates of two timestamps or dates."""
    return F.datediff(F.to_date(later), F.to_date(earlier))


def decay_rate(
    ts: str | Column,
    tiers: Sequence[tuple[dt.date, float]],
    final_rate: float,
) -> Column:
    """Rate of an event by the date of ``ts``: the first tier whose cut-off date
    is on or after the event date, else ``final_rate``. Only the date matters."""
    d = F.to_date(_col(ts))
    expr = None
    for cutoff, rate in tiers:
        cond = d <= date_literal(cutoff)
        expr = F.when(cond, F.lit(float(rate))) if expr is None else expr.when(cond, F.lit(float(rate)))
    if expr is None:
        return F.lit(float(final_rate))
    return expr.otherwise(F.lit(float(final_rate)))


def dot(a: str | Column, b: str | Column, rank: int | None = None) -> Column:
    """Dot product of two numeric arrays in double precision.

    With a known ``rank`` the product is written out element by element, plain
    arithmetic that whole-stage code generation compiles; a vector of another
    length gives null. Without it, ``zip_with`` and ``aggregate`` handle any
    length but run interpreted.
    """
    a, b = _col(a), _col(b)
    if rank is not None:
        total = None
        for i in range(rank):
            term = F.get(a, i).cast("double") * F.get(b, i).cast("double")
            total = term if total is None else total + term
        same = (F.size(a) == F.lit(rank)) & (F.size(b) == F.lit(rank))
        return F.when(same, total)
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def elements(vector: str, rank: int, prefix: str) -> list[Column]:
    """The elements of an array as ``rank`` double columns, ``prefix`` and their place from 0; null for
    an array of another length. Products of plain columns compile to far less code than :func:`dot`,
    for joins that score many pairs of the same vectors."""
    whole = F.size(vector) == F.lit(rank)
    return [F.when(whole, F.get(F.col(vector), F.lit(i)).cast("double")).alias(f"{prefix}{i}") for i in range(rank)]
