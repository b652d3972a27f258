"""Predictions straight from delivered text."""

import datetime as dt
import os

from basketcast.plans import cart
from basketcast.sources import versioned
from tests.fixtures import catalog_df

# Lines made up for this test, some of them deliberately malformed.
LINES = [
    "1,10,3,,100,2015-01-{:02} 10", "1,10,3,,100,2015-01-{:02} 10", "1,11,3,,100,2015-01-{:02} 11", "1,11,4,,100,2015-01-{:02} 12",
    "2,12,3,9q8yy,200,2015-01-{:02} 23", "2,99,3,,200,2015-01-{:02} 23", "user,item,behavior", "3,12,9,,200,2015-01-{:02} 01", "",
]


def deliver(folder, day):
    os.makedirs(folder)
    first = f"9,10,1,,100,2015-01-{day - 1:02} 00\r"  # an earlier date, so that a window can start
    for part, lines in enumerate((LINES[::2], [first, *LINES[1::2]])):
        with open(f"{folder}/actions_{part}.csv", "w", newline="") as f:
            f.writelines(x.format(day) + "\n" for x in lines)


def test_any_month_and_a_given_day(spark, scratch):
    for day in (5, 20):
        deliver(f"{scratch}/in{day}", day)
        found = cart.predict_from_text(spark, f"{scratch}/in{day}", catalog_df(spark), f"{scratch}/out{day}")
        assert sorted(map(tuple, found.collect())) == [(dt.date(2015, 1, day + 1), 1, 10), (dt.date(2015, 1, day + 1), 2, 12)]
    lines = spark.read.parquet(versioned.current(spark, f"{scratch}/out5/lines/delivery=text")[0])
    assert sorted(r.reason for r in lines.where("outcome = 'rejected'").collect()) == ["behavior", "field_count", "field_count"]
    early = cart.predict_from_text(spark, f"{scratch}/in20", catalog_df(spark), f"{scratch}/early", dt.date(2015, 1, 20))
    assert early.count() == 0
