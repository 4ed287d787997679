from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import sample_texts, words_of


def test_one_row_of_each_text_stays_whatever_its_doc_id(spark, scratch_dir):
    texts = [t for t in sample_texts(count=200)[:200] if 60 < len(words_of(t)) < 400]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += rows[:3]  # equal rows
    rows[10], rows[11] = (None, texts[10]), (None, texts[11])
    rows[12] = (13, texts[12])  # two texts with one doc_id
    docs = spark.createDataFrame([(i, t, "en", len(t)) for i, t in rows], "doc_id long, text string, lang string, n_chars long").repartition(4)
    # Other columns, with names that stages use inside.
    for k, name in enumerate(["row_key", "kept_text", "n_removed", "document", "_cut", "key", "a.b"]):
        docs = docs.withColumn(name, F.lit(k))
    columns, kept = docs.columns, None
    for name, stage in corpus_pipeline.STAGES[:3]:
        folder = f"{scratch_dir}/{name.replace(' ', '_')}"
        stage(spark, docs, scratch_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
        kept = kept or {(r.doc_id, r.text) for r in docs.collect()}
    assert docs.columns == columns and len(kept) >= 0.97 * len(texts)
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(kept)
    assert {r[4:] for r in docs.collect()} == {tuple(range(7))}
