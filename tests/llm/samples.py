"""Small documents made up for the tests: copies, near copies, repeats, junk, nulls and odd characters."""

import random
import re

from pyspark.sql import functions as F


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def sample_texts(seed=7, count=120):
    draw = random.Random(seed)
    vocabulary = ["the", "of", "and", "to", *("".join(draw.choices("abdeilnorst", k=draw.randint(2, 8))) for _ in range(400))]
    prose = lambda n: " ".join(draw.choices(vocabulary, weights=[40, 30, 20, 20, *[1] * 400], k=n)).capitalize() + "."
    texts = [prose(draw.randint(1, 300)) for _ in range(count)]
    passage = prose(45)
    texts += [texts[3], texts[3], texts[5] + " more", passage + "\n" + texts[8], texts[9] + " " + passage, passage]
    texts += [None, "", "   \n", "word", "a a a a " * 30, "É́ça 漢字😀 Ünder_score <|endoftext|> it's", "x" * 4000, "\t".join(texts[:40])]
    return texts


def documents(spark, texts=None):
    rows = list(enumerate(sample_texts() if texts is None else texts))
    # A column that shares its name with one that the operators return.
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.withColumn("lang", F.when(F.col("doc_id") % 7 > 0, F.lit("en"))).withColumn("n_words", F.lit(-1)).repartition(5)
