"""Streaming jobs over the weighing table as it is loaded.

Both read ``cat_masses`` with Structured Streaming, keep their progress in a
checkpoint, and write through ``foreachBatch`` into replay-safe folders, so a
job can be stopped and restarted at any point without losing or repeating
rows.

* ``masses_stream_upsert`` keeps the current-weighings table: each batch is
  merged in by obs_id, and a row older than the stored one changes nothing.
  A batch is stored as changes, which every reader merges; once the changes
  have as many rows as the table itself, both are written as a new table. So
  the rows written stay in proportion to the rows read.
* ``ci_stream_daily`` computes a Poisson-bootstrap interval of the mean mass
  per series and calendar day of weighing.  A weighing counts once, by its
  first-loaded row, and only if it was loaded at most three days after the
  end of its day.  A day is final, and is emitted once, when the stream has
  reached rows loaded after that deadline: as rows arrive in load order, no
  later row can still count for it.  Days that are still open when the job
  stops are computed for the result but not stored as emitted, so a job that
  resumes with new rows goes on counting them.
* ``ci_stream_windowed`` does so for windows of four weeks of load time, one
  from every Monday. A row lies in four windows; it is stored once, under its
  week, and a window reads its own four weeks. As rows arrive in load order, a
  window is complete, and appended, once the stream has reached its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bootlane.operators.bootstrap import bootstrap_ci
from bootlane.operators.intervals import SUMMARY_COLUMNS, group_summary, summary_endpoints
from bootlane.operators.vectors import merge_totals, poisson_totals
from bootlane.plans.weighings import REPLICATES, SEED
from bootlane.session import work_dir, written
from bootlane.sources.masses import WEIGHING_COLUMNS, current_weighings, latest_per_key, usable
from bootlane.sources.tables import table_path
from bootlane.streaming.state import complete_attempts, read_batches, write_batch

LATENESS = "3 days"
#: Bytes of the files that a micro-batch takes together; it takes one file at least.
BATCH_BYTES = 256 << 20
WEIGHING_SCHEMA = ("obs_id BIGINT, dataset_id INT, cat_name STRING, colony STRING, mass DOUBLE, "
                   "measured_at TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ")
COUNTED_SCHEMA = "obs_id BIGINT, dataset_id INT, day DATE, mass DOUBLE, counted BOOLEAN"
MARK_SCHEMA = "max_loaded TIMESTAMP_NTZ"
WINDOW_WEEKS = 4
WINDOW_ROWS_SCHEMA = f"{WEIGHING_SCHEMA}, week DATE"
REACHED_SCHEMA = "number BIGINT, reached TIMESTAMP_NTZ"
WINDOWED_SCHEMA = "dataset_id INT, window_start DATE, n BIGINT, estimate DOUBLE, lo DOUBLE, hi DOUBLE"
DAILY_SCHEMA = "dataset_id INT, day DATE, n BIGINT, estimate DOUBLE, lo DOUBLE, hi DOUBLE"


def as_pattern(path: str) -> str:
    """A glob that matches exactly ``path``.

    The file stream source watches folders or patterns; a pattern lets it
    watch one table whether that table is a single file or a folder of parts.
    """
    return f"{path[:-1]}[{path[-1]}]"


def weighing_stream(spark: SparkSession, base: str) -> DataFrame:
    """``cat_masses`` as a stream of micro-batches of bounded size, however many files the loaders wrote."""
    return (spark.readStream.schema(WEIGHING_SCHEMA).option("maxBytesPerTrigger", BATCH_BYTES)
            .parquet(as_pattern(table_path(base, "cat_masses"))))


def run_to_end(stream_df: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; progress lives in ``checkpoint``."""
    q = (stream_df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def masses_stream_upsert(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Keep the current-weighings table from the weighing stream; restarting changes nothing."""
    folder = folder or work_dir(spark, "masses_stream_upsert")
    tables, changes = f"{folder}/current", f"{folder}/changes"

    def stored(session: SparkSession) -> tuple[DataFrame, DataFrame]:
        """The newest table, which is named after the last batch in it, and the changes since."""
        last = max(complete_attempts(session, tables), default=-1)
        return read_batches(session, tables, WEIGHING_SCHEMA, last), read_batches(session, changes, WEIGHING_SCHEMA, last + 1)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(current_weighings(batch), changes, batch_id)
        table, since = stored(batch.sparkSession)
        if since.count() >= table.count():
            write_batch(current_weighings(table.unionByName(since)), tables, batch_id)

    run_to_end(weighing_stream(spark, base), upsert, f"{folder}/checkpoint")
    table, since = stored(spark)
    return current_weighings(table.unionByName(since))


def _deadline(day_col):
    return F.to_timestamp_ntz(F.date_add(day_col, 1)) + F.expr(f"INTERVAL {LATENESS}")


def daily_intervals(counted: DataFrame) -> DataFrame:
    """Poisson percentile interval of the mean mass per series and day, over counted rows."""
    ci = bootstrap_ci(counted.filter(F.col("counted")), "mass", ["obs_id"], ["dataset_id", "day"],
                      kind="poisson", method="percentile", replicates=REPLICATES, seed=SEED)
    return ci.select("dataset_id", "day", F.col("n").cast("long"), "estimate", "lo", "hi")


def ci_stream_daily(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Daily Poisson-bootstrap intervals per series, from weighings as they stream in."""
    folder = folder or work_dir(spark, "ci_stream_daily")
    rows_root, marks_root, out_root = f"{folder}/rows", f"{folder}/marks", f"{folder}/emitted"
    checkpoint = f"{folder}/checkpoint"

    def pending(session: SparkSession, deadline_before=None) -> DataFrame:
        """Counted rows of the days not emitted yet; with a time, only of days whose deadline is before it."""
        counted = read_batches(session, rows_root, COUNTED_SCHEMA)
        emitted = read_batches(session, out_root, DAILY_SCHEMA).select("dataset_id", "day")
        days = counted.filter(F.col("counted")).select("dataset_id", "day").distinct()
        if deadline_before is not None:
            days = days.filter(_deadline(F.col("day")) < F.lit(deadline_before))
        days = days.join(emitted, ["dataset_id", "day"], "left_anti")
        return counted.join(days, ["dataset_id", "day"], "left_semi")

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen = read_batches(session, rows_root, COUNTED_SCHEMA).select("obs_id")
        first = batch.groupBy("obs_id").agg(F.min(F.struct("loaded_at", "dataset_id", "measured_at", "mass"))
                                            .alias("_r")).select("obs_id", "_r.*")
        new = first.join(seen, "obs_id", "left_anti")
        day = F.to_date("measured_at")
        usable = F.col("mass").isNotNull() & ~F.isnan(F.col("mass"))
        rows = new.select("obs_id", "dataset_id", day.alias("day"), "mass",
                          (usable & (F.col("loaded_at") <= _deadline(day))).alias("counted"))
        write_batch(rows, rows_root, batch_id)
        write_batch(batch.agg(F.max("loaded_at").alias("max_loaded")), marks_root, batch_id)
        mark = read_batches(session, marks_root, MARK_SCHEMA).agg(F.max("max_loaded")).first()[0]
        if mark is not None:
            write_batch(daily_intervals(pending(session, mark)), out_root, batch_id)

    run_to_end(weighing_stream(spark, base), handle, checkpoint)
    return read_batches(spark, out_root, DAILY_SCHEMA).unionByName(daily_intervals(pending(spark)))


def windowed_intervals(rows: DataFrame, after=None, until=None) -> DataFrame:
    """Poisson percentile interval per series and window, over windows that end after ``after`` and not after ``until``.

    Of an observation's versions in a window, the latest counts. Rows are resampled once, for all windows in which they
    count: windows add up their parts' replicate totals.
    """
    def days_after(day: str | Column, weeks: int) -> Column:
        return F.date_add(day, 7 * weeks)

    if after is not None:  # weeks whose windows have all ended are not read
        rows = rows.where(F.to_timestamp_ntz(days_after("week", WINDOW_WEEKS)) > F.lit(after))
    latest = latest_per_key(rows, ["week", "obs_id"], ["loaded_at"]).select("week", "obs_id", "dataset_id", "mass")
    # A version counts in the windows of its week that end before the week of the next one begins.
    following = F.lead("week").over(Window.partitionBy("obs_id").orderBy("week"))
    latest = latest.withColumn("_last", F.least("week", days_after(following, -WINDOW_WEEKS)))
    latest = latest.withColumn("_first", days_after("week", 1 - WINDOW_WEEKS))
    placed = usable(latest.where("_first <= _last or week is null"))
    parts = written(poisson_totals(placed, ["mass"], ["obs_id"], ["dataset_id", "_first", "_last"], [(0, 0)], REPLICATES, SEED), "parts")
    starts = F.explode_outer(F.sequence("_first", "_last", F.expr("INTERVAL 7 DAYS"))).alias("window_start")
    parts = parts.select("dataset_id", starts, "origin", "sums")
    end = F.to_timestamp_ntz(days_after("window_start", WINDOW_WEEKS))
    if after is not None:
        parts = parts.where(end > F.lit(after))
    if until is not None:
        parts = parts.where(end <= F.lit(until))
    by = ["dataset_id", "window_start"]
    totals = merge_totals(parts, by, 1, [(0, 0)], group_summary, SUMMARY_COLUMNS)
    return summary_endpoints(totals, by, ["percentile"]).select(*by, F.col("n").cast("long"), "estimate", "lo", "hi")


def ci_stream_windowed(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Mean mass per series with its interval over sliding windows of load time, from weighings as they stream in."""
    folder = folder or work_dir(spark, "ci_stream_windowed")
    rows_root, reached_root, out_root = f"{folder}/rows", f"{folder}/reached", f"{folder}/emitted"

    def reached(session: SparkSession, before: int | None = None):
        marks = read_batches(session, reached_root, REACHED_SCHEMA)
        return (marks if before is None else marks.where(F.col("number") < before)).agg(F.max("reached")).first()[0]

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = batch.select(*WEIGHING_COLUMNS, F.trunc(F.to_date("loaded_at"), "week").alias("week"))
        write_batch(rows, rows_root, batch_id, "week")
        write_batch(batch.agg(F.lit(batch_id).cast("long").alias("number"), F.max("loaded_at").alias("reached")), reached_root, batch_id)
        until = reached(session, batch_id + 1)
        if until is not None:
            held = read_batches(session, rows_root, WINDOW_ROWS_SCHEMA)
            write_batch(windowed_intervals(held, reached(session, batch_id), until), out_root, batch_id)

    run_to_end(weighing_stream(spark, base), handle, f"{folder}/checkpoint")
    still_open = windowed_intervals(read_batches(spark, rows_root, WINDOW_ROWS_SCHEMA), reached(spark))
    return read_batches(spark, out_root, WINDOWED_SCHEMA).unionByName(still_open)
