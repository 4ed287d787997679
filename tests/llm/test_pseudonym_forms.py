import re

from pyspark.sql import functions as F

from lotacao.llm.pseudonyms import pseudonymized
from lotacao.llm.queries import pseudonym_key


def replaced(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    return [r.new for r in rows.select("n", pseudonymized("text", "key").alias("new")).orderBy("n").collect()]


def test_numbers_end_where_their_neighbours_begin(spark):
    # Card and telephone numbers are made up for the test.
    texts = ["4111 1111 1111 1111 123", "4111111111111111 09/27", "555-123-4567 100", "4111 1111 1111 1111", "4111 1111 1111 1112 123"]
    code, expiry, phone, card, invalid = replaced(spark, texts)
    assert code == card + " 123" and card != texts[3]
    assert expiry == card.replace(" ", "") + " 09/27"
    assert phone.endswith(" 100") and phone[:12] != texts[2][:12]
    assert invalid == texts[4]


def test_european_telephone_numbers_and_american_dates(spark):
    # Telephone numbers and dates are made up for the test.
    texts = ["+49 30 12345678", "+33 1 23 45 67 89", "01 23 45 67 89", "+4915112345678", "030 12345678", "089/1234567", "(030) 1234 5678",
             "0151 12345678", "+34 612 345 678", "612 34 56 78", "0033 1 23 45 67 89", "+44 20 7946 0958", "+49 (0)30 123456", "07/25/1985"]
    for old, new in zip(texts, replaced(spark, [f"on {t}, so" for t in texts]), strict=True):
        assert new != f"on {old}, so" and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", f"on {old}, so")
    plain = ["31/02/1985 and 13/13/1985", "in 2019 2020 2021", "1.234.567 of 12 345 678", "0.123456789"]
    assert replaced(spark, plain) == plain


def test_dates_of_both_slashed_orders_stay_apart(spark):
    days = spark.range(2000).select(F.date_add(F.lit("1985-01-01").cast("date"), F.col("id").cast("int")).alias("day"))
    texts = days.select(F.date_format("day", "dd/MM/yyyy").alias("text")).union(days.filter("day(day) > 12").select(F.date_format("day", "MM/dd/yyyy")))
    assert texts.select(pseudonymized("text", "key")).distinct().count() == texts.count()


def test_notations_of_a_telephone_number_stay_linked(spark):
    # Telephone numbers are made up for the test.
    found = replaced(spark, ["555-123-4567", "(555) 123-4567", "555.123.4567", "555-123-4568"])
    digits = [re.sub(r"\D", "", text) for text in found]
    assert digits[0] == digits[1] == digits[2] != digits[3] and digits[0] != "5551234567"
    assert re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", found[1])


def test_key_comes_from_the_session_or_is_new(spark):
    setting = "spark.lotacao.pseudonymSecret"
    assert pseudonym_key(spark) != pseudonym_key(spark)
    spark.conf.set(setting, "chosen for the test")
    try:
        assert pseudonym_key(spark) == "chosen for the test"
    finally:
        spark.conf.unset(setting)
