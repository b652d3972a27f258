"""Batch ingest of a log delivery and the incremental merge of item counts."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketcast.defaults import BEHAVIORS
from basketcast.plans.tables import Tables
from basketcast.session import job_dir
from basketcast.sources import schemas, versioned
from basketcast.sources.text import REJECT_COLUMNS, TYPED_COLUMNS, parse_log_lines, typed_rows

EVENT_KEY = ["user_id", "item_id", "behavior", "ts"]


def ingest_delivery(lines: DataFrame, table_dir: str, delivery: str) -> str:
    """Parse a delivery and write it as the delivery's own version of the ingest
    table: typed rows with ``outcome = 'typed'`` (the log rows) and malformed
    lines with ``outcome = 'rejected'`` (the quarantine), in one pass and one
    commit.

    A rerun replaces the delivery's version whole, so no line is added twice.
    Returns the version's data path.
    """
    parsed = parse_log_lines(lines)
    rejected = F.col("reason").isNotNull()
    out = parsed.select(
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("typed")).alias("outcome"),
        *[c for c in TYPED_COLUMNS],
        F.when(rejected, F.col("line")).alias("line"),
        "reason",
    )
    # Outcome stays a column, sorted within each file, so a reader of one
    # outcome skips the other's row groups by their statistics.
    return versioned.commit(out.sortWithinPartitions("outcome"), f"{table_dir}/delivery={delivery}")


def _ingest(spark: SparkSession, tables_dir: str) -> str:
    root = job_dir(spark, "ingest", tables_dir)
    return ingest_delivery(Tables(spark, tables_dir).log_lines(), root, "log_lines")


def _outcome(spark: SparkSession, path: str, outcome: str, columns) -> DataFrame:
    return spark.read.schema(_INGEST_SCHEMA).parquet(path).where(F.col("outcome") == outcome).select(*columns)


_INGEST_SCHEMA = (
    "outcome string, line_id long, file_name string, user_id long, item_id long, behavior int,"
    " geohash string, category_id long, ts timestamp_ntz, line string, reason string"
)


def read_ingest_table(spark: SparkSession, table_dir: str, outcome: str = "typed") -> DataFrame:
    """Every delivery's current version in an ingest table, as one table.

    ``outcome='typed'`` gives the appended log rows, ``'rejected'`` the
    quarantine. Deliveries are found from their commit records, one small
    listing job; a delivery that never committed is not visible.
    """
    try:
        commits = (
            spark.read.schema("version string, seq long")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", "*.json")
            .json(table_dir)
        )
        named = commits.withColumn("_delivery", F.regexp_extract(F.input_file_name(), r"delivery=([^/]+)/commits", 1))
        named = named.where(F.col("_delivery") != "")
        latest = named.groupBy("_delivery").agg(F.max_by("version", F.struct("seq", "version")).alias("version")).collect()
    except AnalysisException:
        latest = []
    paths = [f"{table_dir}/delivery={r['_delivery']}/data/{r['version']}" for r in latest]
    if not paths:
        return spark.createDataFrame([], _INGEST_SCHEMA).select(*(TYPED_COLUMNS if outcome == "typed" else REJECT_COLUMNS))
    reader = spark.read.schema(_INGEST_SCHEMA).option("recursiveFileLookup", "true")
    rows = reader.parquet(*paths).where(F.col("outcome") == outcome)
    return rows.select(*(TYPED_COLUMNS if outcome == "typed" else REJECT_COLUMNS))


def raw_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the delivery in ``log_lines``, as appended to the log table."""
    return _outcome(spark, _ingest(spark, tables_dir), "typed", TYPED_COLUMNS)


def log_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of the delivery with their first failing rule, as quarantined."""
    return _outcome(spark, _ingest(spark, tables_dir), "rejected", REJECT_COLUMNS)


def merge_item_counts(spark: SparkSession, state_dir: str, sources: dict[str, Callable[..., DataFrame]]) -> str:
    """Bring the item counts kept in ``state_dir`` up to date with ``sources``.

    ``sources`` maps the path of each table to a function that reads the events of the
    paths it is given. A merge reads only files that no earlier one has counted. An event
    that lies in several files, of one source or of several, counts once. If a counted
    file was rewritten or is gone, everything is counted anew, so the counts always are
    those of the files that exist. Without new files nothing is written.

    Each version of the state holds ``counts`` (item_behavior_counts), the ``files`` counted
    so far, the ``events`` it added, sorted by time, and ``parts``, the folders of all events
    with the times they span. Returns the current version's path.
    """
    files = reduce(DataFrame.unionByName, [_files(spark, path) for path in sources])
    found = versioned.current(spark, state_dir)
    parts = []
    if found is not None:
        seen = spark.read.parquet(f"{found[0]}/files")
        if seen.join(files, seen.columns, "left_anti").isEmpty():
            fresh = files.join(seen, files.columns, "left_anti").groupBy("source").agg(F.collect_list("path")).collect()
            if not fresh:
                return found[0]
            parts = spark.read.parquet(f"{found[0]}/parts").collect()  # one for each merge
    if parts:
        counts = spark.read.parquet(f"{found[0]}/counts")
        given = [sources[source](*paths) for source, paths in fresh]
    else:
        counts = spark.createDataFrame([], "item_id long, n_b1 long, n_b2 long, n_b3 long, n_b4 long")
        given = [read(path) for path, read in sources.items()]
    events = reduce(DataFrame.unionByName, [rows.select(*EVENT_KEY) for rows in given])
    if parts:
        first, last = events.agg(F.min("ts"), F.max("ts")).first()
        near = [p.path for p in parts if None in (first, p.first, p.last) or (p.first <= last and first <= p.last)]
        if near:
            known = spark.read.schema(events.schema).parquet(*near)
            if first is not None:
                known = known.where(F.col("ts").between(first, last) | F.col("ts").isNull())
            same = [events[c].eqNullSafe(known[c]) for c in EVENT_KEY]
            events = events.join(known, reduce(Column.__and__, same), "left_anti")

    def write(path: str) -> None:
        # Sorted by time, so that later merges skip the row groups outside their own times.
        events.distinct().sortWithinPartitions("ts").write.parquet(f"{path}/events")
        new = spark.read.schema(events.schema).parquet(f"{path}/events")
        increments = new.groupBy("item_id").agg(
            *[F.count_if(F.col("behavior") == b).cast("long").alias(f"d{b}") for b in BEHAVIORS]
        )
        total = {b: F.coalesce(F.col(f"n_b{b}"), F.lit(0)) + F.coalesce(F.col(f"d{b}"), F.lit(0)) for b in BEHAVIORS}
        updated = counts.join(increments, "item_id", "full_outer")
        updated.select("item_id", *[n.cast("long").alias(f"n_b{b}") for b, n in total.items()]).write.parquet(f"{path}/counts")
        span = new.agg(F.lit(f"{path}/events").alias("path"), F.min("ts").alias("first"), F.max("ts").alias("last"))
        spark.createDataFrame(parts, span.schema).union(span).coalesce(1).write.parquet(f"{path}/parts")
        files.write.parquet(f"{path}/files")

    return versioned.commit_with(write, spark, state_dir)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """The files of a table with their sizes and times of change; their content is not read."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return found.select(F.lit(path).alias("source"), "path", "length", "modificationTime")


def upsert_item_behavior_counts(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Item counts of the log, with the ingested delivery merged in."""
    state_dir = state_dir or job_dir(spark, "item_count_merges", tables_dir)
    t = Tables(spark, tables_dir)
    sources = {
        t.path("behavior_log"): spark.read.schema(schemas.BEHAVIOR_LOG).parquet,
        t.path("log_lines"): lambda *paths: typed_rows(parse_log_lines(spark.read.schema(schemas.LOG_LINES).parquet(*paths))),
    }
    path = merge_item_counts(spark, state_dir, sources)
    return spark.read.parquet(f"{path}/counts")
