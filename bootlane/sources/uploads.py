"""Parsing raw uploaded CSV lines: a strict parse with a quarantine, and a lenient load.

Uploads arrive as files of lines ``id,mass`` under ``incoming/<table_name>/``.
A file that was sent again (same name, later ``received_at``) is ignored: only
its earliest copy counts.  The strict parse accepts a file only when its
header is ``id,mass`` (ignoring a byte-order mark, spaces and case) and a line
only when, after one trailing carriage return is dropped, it is exactly an
integer and a plain decimal number separated by one comma.  Every other line
of a kept copy is quarantined with the first reason that applies, so good
rows, quarantined rows and valid headers account for every line exactly once.
All rules are column expressions; nothing leaves the JVM.  Text is converted
with ``try_cast`` only: the optimizer may evaluate a conversion before the
filter that rules a line out, and a failing cast must not stop the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEGER = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
REASONS = ("bad_header", "empty_line", "field_count", "bad_id", "bad_mass")


def earliest_copies(uploads: DataFrame) -> DataFrame:
    """Lines of the earliest received copy of each file, exact duplicate lines removed."""
    first = uploads.groupBy("file").agg(F.min("received_at").alias("_first"))
    kept = uploads.join(first, (uploads["file"] == first["file"]) & (uploads["received_at"] == first["_first"]),
                        "left_semi")
    return kept.dropDuplicates(["file", "line_no", "received_at"])


def with_series(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Attach ``dataset_id`` from the folder after ``incoming/`` matched to the catalog's table name."""
    folder = F.regexp_extract(F.col("file"), r"^incoming/([^/]+)/", 1)
    cat = F.broadcast(catalog.select(F.col("table_name").alias("_folder"), "dataset_id"))
    return lines.withColumn("_folder", folder).join(cat, "_folder").drop("_folder")


def _strip_cr(line):
    return F.regexp_replace(line, r"\r\z", "")


def header_ok(line) -> F.Column:
    """A header is valid when, without a leading byte-order mark and spaces, it reads id,mass in any case."""
    cleaned = F.lower(F.regexp_replace(F.regexp_replace(line, "^\\ufeff", ""), " ", ""))
    return cleaned == F.lit("id,mass")


def classify_lines(copies: DataFrame) -> DataFrame:
    """Each line of the kept copies with ``reason`` (null for a good data line or a valid header).

    Adds ``_id`` and ``_mass`` text fields of data lines.
    """
    headers = copies.filter(F.col("line_no") == 1).select("file", header_ok(F.col("line")).alias("_hdr_ok"))
    j = copies.join(headers, "file", "left")
    body = _strip_cr(F.col("line"))
    fields = F.split(body, ",", -1)
    nfields = F.size(fields)
    id_txt = F.element_at(fields, 1)
    mass_txt = F.when(nfields >= 2, F.element_at(fields, 2))
    hdr_ok = F.coalesce(F.col("_hdr_ok"), F.lit(False))
    id_ok = id_txt.rlike(INTEGER) & id_txt.try_cast("long").isNotNull()
    reason = (
        F.when(~hdr_ok, F.lit("bad_header"))
        .when(F.col("line_no") == 1, F.lit(None).cast("string"))
        .when(body == F.lit(""), F.lit("empty_line"))
        .when(nfields != 2, F.lit("field_count"))
        .when(~id_ok, F.lit("bad_id"))
        .when(~mass_txt.rlike(DECIMAL), F.lit("bad_mass"))
    )
    return j.withColumn("reason", reason).withColumn("_id", id_txt).withColumn("_mass", mass_txt).drop("_hdr_ok")


def strict_parse(uploads: DataFrame, catalog: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, quarantine)``: typed good rows and every rejected line with its reason.

    good: ``file, line_no, dataset_id, id, mass``; quarantine: ``file, line_no, line, reason``.
    """
    lines = classify_lines(with_series(earliest_copies(uploads), catalog))
    good = lines.filter((F.col("line_no") > 1) & F.col("reason").isNull()).select(
        "file", F.col("line_no").cast("long"), F.col("dataset_id").cast("int"),
        F.col("_id").try_cast("long").alias("id"), F.col("_mass").try_cast("double").alias("mass"))
    bad = lines.filter(F.col("reason").isNotNull()).select(
        "file", F.col("line_no").cast("long"), "line", "reason")
    return good, bad


def quarantine_all(uploads: DataFrame) -> DataFrame:
    """Rejected lines of every kept copy, whether or not its folder names a known series."""
    lines = classify_lines(earliest_copies(uploads))
    return lines.filter(F.col("reason").isNotNull()).select("file", F.col("line_no").cast("long"), "line", "reason")


def lenient_parse(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every data line with an integer id; masses that do not parse become null.

    Line 1 of every file is skipped; fields are trimmed of spaces and double
    quotes; a line must still have exactly two fields.
    """
    lines = with_series(earliest_copies(uploads), catalog).filter(F.col("line_no") > 1)
    fields = F.split(_strip_cr(F.col("line")), ",", -1)

    def clean(c):
        return F.regexp_replace(c, r'^[ "]+|[ "]+$', "")

    id_txt = clean(F.element_at(fields, 1))
    mass_txt = clean(F.element_at(fields, 2))
    keep = (F.size(fields) == 2) & id_txt.rlike(INTEGER) & id_txt.try_cast("long").isNotNull()
    return lines.filter(keep).select(
        "file", F.col("line_no").cast("long"), F.col("dataset_id").cast("int"),
        id_txt.try_cast("long").alias("id"),
        F.when(mass_txt.rlike(DECIMAL), mass_txt.try_cast("double")).alias("mass"))


def file_summary(uploads: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per received file: copies, arrival times, and line counts of its earliest copy."""
    arrivals = uploads.groupBy("file").agg(
        F.countDistinct("received_at").cast("int").alias("copies"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    lines = classify_lines(earliest_copies(uploads))
    good = (F.col("line_no") > 1) & F.col("reason").isNull()
    counts = lines.groupBy("file").agg(
        (F.count(F.lit(1)) - F.lit(1)).cast("long").alias("data_lines"),
        F.count_if(good).cast("long").alias("good_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("long").alias("rejected_lines"),
        F.avg(F.when(good, F.col("_mass").try_cast("double"))).alias("mean_mass"))
    return arrivals.join(counts, "file", "left").select(
        "file", "copies", "first_received", "last_received", "data_lines", "good_lines", "rejected_lines",
        "mean_mass")
