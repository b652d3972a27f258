"""Drop lines that a site repeats on many of its pages.

A line's frequency is relative to its site: the pages that contain it divided by all
pages of the site. Navigation, notices and slogans stand out on small sites as well as
on large ones, whereas a line common to many sites but rare on each stays.

Near copies of one page share their lines too. Where a corpus may hold many copies of a
text, ``keep_first`` leaves every line on the first page that has it, so that one copy
stays whole, and leaves copies without a line of their own as they are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm import textbytes
from basketcast.llm.storage import written

_SCHEMA = "site string, line long, pages long, first long"


def _line_hashes(data: np.ndarray, offsets: np.ndarray):
    starts, ends, first = textbytes.spans(data, offsets, textbytes.LINES)
    return starts, ends, first, textbytes.RangeHashes(data).of(starts, ends).view(np.int64)


def _count(batches):
    """Pages per site and line of each block and the least page number; line 0 counts the site's pages."""
    for batch in batches:
        for row, data, offsets in textbytes.blocks(batch.column(1)):
            _, _, first, lines = _line_hashes(data, offsets)
            page = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            site = batch.column(0).slice(row, len(offsets) - 1).to_pandas()
            seen = pd.DataFrame({"page": page, "line": lines}).drop_duplicates()
            seen = pd.concat([seen, pd.DataFrame({"page": np.arange(len(site)), "line": 0})])
            seen["site"] = site.to_numpy(object)[seen["page"]]
            seen["first"] = batch.column(2).to_numpy()[row + seen["page"]]
            found = seen.groupby(["site", "line"], dropna=False, sort=False)["first"].agg(["size", "min"]).reset_index()
            columns = [pa.array(found["site"], pa.string(), from_pandas=True), *(pa.array(found[c]) for c in ("line", "size", "min"))]
            yield pa.record_batch(columns, ["site", "line", "pages", "first"])


def _drop(keep_copies: bool):
    def drop_lines(batches):
        for batch in batches:
            texts, dropped = [], []
            for row, data, offsets in textbytes.blocks(batch.column(1)):
                starts, ends, first, lines = _line_hashes(data, offsets)
                for i in range(len(offsets) - 1):
                    bad, own = batch.column(2)[row + i], slice(first[i], first[i + 1])
                    drop = np.zeros(0, bool)
                    if bad.is_valid:
                        frequent = bad.values.field("line").to_numpy()
                        elsewhere = bad.values.field("first").to_numpy() != batch.column(3)[row + i].as_py()
                        drop = np.isin(lines[own], frequent[elsewhere])
                        if keep_copies and np.isin(lines[own], frequent).all():
                            drop[:] = False
                    if drop.any():
                        text = data[offsets[i] : offsets[i + 1]]
                        keep = np.ones(len(text) + 1, bool)
                        for a, b in zip(starts[own][drop] - offsets[i], ends[own][drop] - offsets[i]):
                            keep[a : b + 1] = False  # with its line feed
                        left = text[keep[:-1]].tobytes().decode()
                        texts.append(left if keep[-1] else left.removesuffix("\n"))
                    else:
                        texts.append(batch.column(1)[row + i].as_py())
                    dropped.append(int(drop.sum()))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), pa.array(dropped, pa.int64())], ["page", "text", "dropped"])

    return drop_lines


def drop_site_lines(
    docs: DataFrame, site: str = "source", max_ratio: float = 0.05, min_pages: int = 3, keep_first: str | None = None
) -> DataFrame:
    """``docs`` without the lines that more than ``max_ratio`` of their site's pages contain.

    ``docs`` has ``text`` and the column named by ``site``; all its columns are returned, and
    ``dropped_lines`` is added (or replaced). The ratio decides at every size of a site; a line on
    fewer than ``min_pages`` pages may be there by chance and stays. With ``keep_first``, the name of
    a column of whole numbers, every line stays on the site's page with the least number that has it;
    pages without a number come last, and pages that share it all keep the line.
    So do pages without a line of their own, which are copies that a later step can tell as such. Pages without a site count as one site; a null text has no lines.
    """
    site_of = F.col(site).cast("string").alias("site")
    number = (F.coalesce(F.col(keep_first).cast("long"), F.lit(2**63 - 1)) if keep_first else F.lit(0).cast("long")).alias("number")
    counts = docs.select(site_of, "text", number).mapInArrow(_count, _SCHEMA).groupBy("site", "line")
    counts = counts.agg(F.sum("pages").alias("pages"), F.min("first").alias("first"))
    counts = written(counts.where((F.col("pages") >= min_pages) | (F.col("line") == 0)))
    totals = counts.where("line = 0").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    frequent = counts.where("line != 0").join(totals, F.col("site").eqNullSafe(F.col("of"))).where(F.col("pages") > F.col("total") * max_ratio)
    # One row for each site, with at most (lines of an average page / max_ratio) lines.
    first = F.col("first") if keep_first else F.lit(-1).cast("long").alias("first")
    frequent = written(frequent.groupBy("of").agg(F.collect_list(F.struct("line", first)).alias("lines")))
    pages = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("page"), "text", site_of, number)
    pages = pages.join(frequent, F.col("site").eqNullSafe(F.col("of")), "left").select("page", "text", "lines", "number")
    schema = pages.select("page", "text", F.lit(0).cast("long").alias("dropped")).schema
    cleaned = pages.mapInArrow(_drop(keep_first is not None), schema)
    kept = [F.col("text") if c == "text" else F.col("page")[c].alias(c) for c in docs.columns if c != "dropped_lines"]
    return cleaned.select(*kept, F.col("dropped").alias("dropped_lines"))
