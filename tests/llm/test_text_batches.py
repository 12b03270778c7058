"""Python functions get long texts in small batches, unless the session says otherwise."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from bootlane.llm.common import BATCH_SETTING, hand_over_little_text


def test_batches_of_long_texts_are_small(spark):
    @F.arrow_udf("int")
    def rows_at_a_time(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int32())

    own = spark.newSession()
    texts = own.range(0, 1000, 1, 1).select(F.repeat(F.lit("word "), 4000).alias("text"))  # 20 MB
    most = texts.select(rows_at_a_time("text").alias("n")).groupBy().max("n")
    hand_over_little_text(own)
    assert most.first()[0] < 300


def test_a_limit_of_the_session_stays(spark):
    own = spark.newSession()
    own.conf.set(BATCH_SETTING, "123456")
    hand_over_little_text(own)
    assert own.conf.get(BATCH_SETTING).startswith("123456")
