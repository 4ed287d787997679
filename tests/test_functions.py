from pyspark.sql import functions as F

from lotacao.functions.numbers import cell_class, digit_count, locale_double
from lotacao.functions.periods import days_in_month, label_month
from lotacao.functions.text import decoded_text, text_lines


def test_decoding_prefers_utf8_and_falls_back_to_latin1(spark):
    rows = [(bytearray("Óbitos\r\nx\n".encode("utf-8")),), (bytearray("Óbitos\nx".encode("latin-1")),),
            (bytearray(b"\xef\xbb\xbf\"C\xc3\xb3d.\""),), (bytearray(b""),)]
    df = spark.createDataFrame(rows, "content binary").select(text_lines(decoded_text("content")).alias("l"))
    got = [r.l for r in df.collect()]
    assert got == [["Óbitos", "x"], ["Óbitos", "x"], ['"Cód."'], []]


def test_locale_numbers_and_cell_classes(spark):
    cells = ["1234,5", "-7", "-", "", "x", "...", "1d", "NaN", "1.5", "0,25"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = df.select(locale_double(F.col("c")).alias("v"), cell_class(F.col("c")).alias("k")).collect()
    assert [r.v for r in got] == [1234.5, -7.0, None, None, None, None, None, None, None, 0.25]
    assert [r.k for r in got] == ["numero", "numero", "traco", "vazio"] + ["invalido"] * 5 + ["numero"]


def test_digit_counts(spark):
    df = spark.createDataFrame([("12.345",), ("...",), ("-",), ("987",)], "c string")
    assert [r.v for r in df.select(digit_count(F.col("c")).alias("v")).collect()] == [12345, None, None, 987]


def test_calendar(spark):
    df = spark.createDataFrame([(2024, 2), (2025, 2), (2025, 12)], "a int, m int")
    assert [r.d for r in df.select(days_in_month(F.col("a"), F.col("m")).alias("d")).collect()] == [29, 28, 31]
    labels = spark.createDataFrame([("Fev",), ("fev",), ("Dez",)], "l string")
    got = labels.select(label_month(F.concat(F.lit("2025/"), F.col("l"))).alias("m")).collect()
    assert [r.m for r in got] == [2, None, 12]
