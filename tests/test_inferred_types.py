"""Column types inferred from uploaded lines: each rule on made-up files."""

from __future__ import annotations

import datetime

import pytest

from bootlane.sources.inference import inferred_columns

T0, T1 = datetime.datetime(2025, 3, 1), datetime.datetime(2025, 3, 2)
SCHEMA = "file string, line_no long, line string, received_at timestamp_ntz"


def infer(spark, lines, **more):
    """The result for one made-up file with the given data lines."""
    rows = [("f", i, line, T0) for i, line in enumerate(["id,mass", *lines], 1)]
    return tuple(inferred_columns(spark.createDataFrame(rows, SCHEMA)).first())[1:]


@pytest.mark.parametrize("lines, want", [
    (["1,4", "-2,+5"], (2, 0, "bigint", "bigint", 0, 4.5)),
    (["1,4.5", "2,5"], (2, 0, "bigint", "double", 0, 4.75)),
    (["1,1e1", "2,2.5E-1"], (2, 0, "bigint", "double", 0, 5.125)),
    (["1,4.5", "2,heavy"], (2, 0, "bigint", "string", 0, None)),
    (["1,5.", "2,4"], (2, 0, "bigint", "string", 0, None)),
    (["1,.5"], (1, 0, "bigint", "string", 0, None)),
    (["1,NA", "2,", '3,""', '4,"NA"', "5,4"], (5, 0, "bigint", "bigint", 4, 4.0)),
    (["1,NA", "NA,"], (2, 0, "bigint", None, 2, None)),
    ([' "7" , "4.5" '], (1, 0, "bigint", "double", 0, 4.5)),
    (['1,""4""'], (1, 0, "bigint", "string", 0, None)),
    (['1," 4"'], (1, 0, "bigint", "string", 0, None)),
    (['"1,4",5', "", "6", "7,8,9", "a,4"], (1, 4, "string", "bigint", 0, 4.0)),
    (["1,4\r", "2,5\r\r"], (2, 0, "bigint", "string", 0, None)),
    (["9223372036854775807,-9223372036854775808"], (1, 0, "bigint", "bigint", 0, -9223372036854775808.0)),
    (["9223372036854775808,-9223372036854775809"], (1, 0, "double", "double", 0, -9223372036854775808.0)),
    ([], (0, 0, None, None, 0, None)),
    (["", "1"], (0, 2, None, None, 0, None)),
])
def test_rules(spark, lines, want):
    assert infer(spark, lines) == want


def test_earliest_copy_and_repeated_lines(spark):
    rows = [("a", 1, "5,x", T0), ("a", 2, "1,4", T0), ("a", 2, "1,4", T0), ("a", 2, "1,x", T1), ("a", 1, "5,x", T1), ("b", 2, "1,2", T1)]
    got = {tuple(r) for r in inferred_columns(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("a", 1, 0, "bigint", "bigint", 0, 4.0), ("b", 1, 0, "bigint", "bigint", 0, 2.0)}
    assert inferred_columns(spark.createDataFrame([], SCHEMA)).collect() == []
