"""Column expressions shared by the operators; all are built-in Spark expressions."""

from basketcast.functions.columns import (
    count_where,
    day_index,
    days_between,
    decay_rate,
    dot,
    elements,
    hour_floor,
    ratio_2dp,
    ratio_2dp_or,
    sum_where,
    ts_literal,
    date_literal,
)

__all__ = [
    "count_where",
    "day_index",
    "days_between",
    "decay_rate",
    "dot",
    "elements",
    "hour_floor",
    "ratio_2dp",
    "ratio_2dp_or",
    "sum_where",
    "ts_literal",
    "date_literal",
]
