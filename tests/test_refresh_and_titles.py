import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotacao.functions.text import text_lines
from lotacao.plans import jobs
from lotacao.sources import landing


def landed_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return [landing.read_landed_table(spark, f"{folder}/{name}.parquet") for name in ("population_files", "report_files")]


def test_a_blank_line_before_the_last_line_end_counts(spark):
    texts = spark.createDataFrame([("X\n\n",), ("X\r\n\r\n",), ("X\nY",), ("",)], "t string")
    assert [r[0] for r in texts.select(text_lines(F.col("t"))).collect()] == [["X", ""], ["X", ""], ["X", "Y"], []]


def test_tables_are_read_from_a_uri(spark, data_dir):
    assert jobs.landed_inputs(spark, f"file:{data_dir}/sf0.001", 2025, 0.6).routed.count() > 0
