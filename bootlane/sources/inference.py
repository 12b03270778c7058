"""Column types inferred from text, for any number of files in one pass.

The types form a chain, each wider than the one before: ``bigint``, ``double``,
``string``. A value has the first type that it fits, and a column the widest
type of its values. That is a maximum, so tasks can work it out for parts of
a file and merge the parts; no file has to be read by one task, or twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TYPES = ("bigint", "double", "string")
WHOLE = r"^[+-]?[0-9]+\z"
REAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def type_level(value: Column) -> Column:
    """Place in ``TYPES`` (from 1) of the first type that a text fits; null for a null.

    ``bigint`` is a whole number within 64 bits, ``double`` a decimal number with or without an exponent.
    """
    fits_64_bits = value.rlike(WHOLE) & value.try_cast("long").isNotNull()
    return F.when(value.isNull(), None).when(fits_64_bits, 1).when(value.rlike(REAL), 2).otherwise(3)


def type_name(level: Column) -> Column:
    """Name of a type by its place; null for a column without values."""
    return F.when(level.isNotNull(), F.element_at(F.array(*map(F.lit, TYPES)), level))


def field(text: Column) -> Column:
    """A CSV field without outer spaces and one pair of double quotes; null if it is then empty or ``NA``."""
    bare = F.regexp_replace(F.regexp_replace(text, r"^ +| +\z", ""), r'^"((?s).*)"\z', "$1")
    return F.when(~bare.isin("", "NA"), bare)


def inferred_columns(uploads: DataFrame) -> DataFrame:
    """Inferred types of the columns id and mass of every uploaded file, with its rows and missing masses.

    Takes ``file, line_no, line, received_at``. Only the earliest copy of a
    file counts, and of repeated lines one. Line 1 is the header. Returns
    ``file, rows, skipped, id_type, mass_type, missing_mass, mean_mass``; lines
    without exactly two fields are skipped, and a file without data lines keeps
    its row. Lines are parsed where they are read: only numbers are
    shuffled, and only aggregates, so a very large file has no task of its own.
    """
    fields = F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1)
    two = (F.col("line_no") > 1) & (F.size(fields) == 2)
    mass = field(F.get(fields, F.lit(1)))
    lines = uploads.select(
        "file", "received_at", "line_no", F.when(F.col("line_no") > 1, F.coalesce(two, F.lit(False)).cast("int")).alias("row"),
        F.when(two, type_level(field(F.get(fields, F.lit(0))))).alias("id_level"),
        F.when(two, type_level(mass)).alias("mass_level"), F.when(two, mass.try_cast("double")).alias("mass"),
    )
    measures = ["row", "id_level", "mass_level", "mass"]
    copies = lines.groupBy("file", "received_at", "line_no").agg(*(F.max(c).alias(c) for c in measures)).groupBy("file", "received_at").agg(
        F.count_if(F.col("row") == 1).alias("rows"), F.count_if(F.col("row") == 0).alias("skipped"),
        F.max("id_level").alias("id_level"), F.max("mass_level").alias("mass_level"),
        F.count_if((F.col("row") == 1) & F.col("mass_level").isNull()).alias("missing_mass"), F.avg("mass").alias("mean_mass"),
    )
    rest = [c for c in copies.columns if c not in ("file", "received_at")]
    first = copies.groupBy("file").agg(F.min_by(F.struct(*rest), "received_at").alias("first")).select("file", "first.*")
    return first.select(
        "file", "rows", "skipped", type_name(F.col("id_level")).alias("id_type"), type_name(F.col("mass_level")).alias("mass_type"),
        "missing_mass", F.when(F.col("mass_level") < 3, F.col("mean_mass")).alias("mean_mass"),
    )
