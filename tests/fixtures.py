"""A 16-row behaviour log and a 5-row catalog, built around the rule's corner cases.

The rows are made up for the tests: an exact duplicate, two hours of one day,
both decay cut-off days, a cart after a buy, hour 00 at a window's start and
end, a cart and a buy in the same hour (buy listed first), an item missing from
the catalog and a group with a single event.
"""

import datetime as dt

from basketcast.sources import schemas

LOG_ROWS = [
    (1, 10, 1, None, 100, "2014-11-18 09"),
    (1, 10, 1, None, 100, "2014-11-18 09"),
    (1, 10, 1, None, 100, "2014-11-18 11"),
    (1, 10, 3, None, 100, "2014-11-27 10"),
    (1, 10, 4, None, 100, "2014-11-28 08"),
    (1, 10, 4, None, 100, "2014-12-07 12"),
    (1, 10, 3, None, 100, "2014-12-16 20"),
    (1, 11, 1, "9q8yy", 100, "2014-11-18 09"),
    (1, 11, 3, None, 100, "2014-12-10 00"),
    (1, 11, 4, None, 100, "2014-12-18 15"),
    (2, 10, 4, None, 100, "2014-12-08 10"),
    (2, 10, 3, None, 100, "2014-12-08 10"),
    (2, 12, 2, None, 200, "2014-12-01 07"),
    (2, 12, 3, None, 200, "2014-12-17 23"),
    (2, 13, 3, None, 200, "2014-12-12 05"),
    (3, 12, 4, None, 200, "2014-12-18 00"),
]

CATALOG_ROWS = [(10, None, 100), (10, "9q8yy", 100), (11, None, 100), (12, None, 200), (14, None, 300)]


def hour(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H")


def log_df(spark, rows=LOG_ROWS, partitions: int = 3):
    data = [(u, i, b, g, c, hour(t)) for u, i, b, g, c, t in rows]
    return spark.createDataFrame(data, schemas.BEHAVIOR_LOG).repartition(partitions)


def catalog_df(spark, rows=CATALOG_ROWS):
    return spark.createDataFrame(rows, schemas.ITEM_CATALOG)


def factor_df(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in v]) for i, v in rows], schemas.FACTORS)


def by_key(df, key):
    key = [key] if isinstance(key, str) else list(key)
    out = {}
    for row in df.collect():
        d = row.asDict()
        out[tuple(d[k] for k in key) if len(key) > 1 else d[key[0]]] = d
    return out
