import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lotacao.llm import language_model
from lotacao.llm.nearest import nearest_neighbours
from lotacao.llm.pseudonyms import pseudonymized
from lotacao.llm.quality import js_distance, language_references, quality
from lotacao.llm.sharding import assign_shards
from tests.llm.samples import documents, lowered, sample_texts, words_of


def test_neighbours_reach_recall_and_exact_scores(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:140] = vectors[100]  # equal vectors, more than are asked for
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] + [1.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    asked = table.filter("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    found = nearest_neighbours(asked, table, k=20).toPandas().sort_values(["query_id", "rank"])
    assert (found.groupby("query_id")["rank"].apply(list) == found.groupby("query_id")["rank"].apply(lambda r: list(range(1, 21)))).all()
    products = vectors.astype(float) @ vectors.astype(float).T
    hits = 0
    for query, own in found.groupby("query_id"):
        best = sorted((i for i in range(3000) if i != query), key=lambda i: (-round(products[query, i], 12), i))[:20]
        hits += len(set(best) & set(own.vec_id))
        assert np.allclose(own.score, products[query, own.vec_id]) and query not in set(own.vec_id)
    assert hits >= 0.95 * len(found) and found.query_id.max() < 3000


def test_queries_of_several_batches_are_all_answered(spark):
    vectors = np.random.default_rng(6).normal(size=(600, 8)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "100")
    try:
        found = nearest_neighbours(table.withColumnRenamed("vec_id", "query_id"), table, k=3).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r.query_id, r["rank"]) for r in found) == [(i, rank) for i in range(600) for rank in (1, 2, 3)]


def test_language_model_base_is_exact_and_held_out_texts_gain(spark, monkeypatch):
    monkeypatch.setattr(language_model, "MOST_WORDS", 100)  # so that rare words are joined
    texts = sample_texts(count=300) * 2
    docs = documents(spark, texts)
    held = F.col("doc_id") % 7 == 2
    model, counts = language_model.train(docs.filter(~held))
    found = language_model.score(docs, model, counts).toPandas().set_index("doc_id")
    tokens = [[*words_of(lowered(t)), None] for t in texts]
    seen = Counter(w for i, words in enumerate(tokens) if i % 7 != 2 for w in words)
    places = seen.total() + len(seen) + 1
    assert (model.tokens, model.distinct, len(found)) == (seen.total(), len(seen), len(texts))
    for i, words in enumerate(tokens):
        assert math.isclose(found.base_score[i], sum(math.log10((seen[w] + 1) / places) for w in words), rel_tol=1e-9)
        assert (found.n_tokens[i], found.n_known[i]) == (len(words), sum(seen[w] > 0 for w in words))
    apart = found[found.index % 7 == 2]
    assert apart.score.sum() > apart.base_score.sum()


def test_shards_are_even_gapless_and_move_little(spark):
    rows = documents(spark).select("doc_id", "n_words")
    dealt = assign_shards(rows, "doc_id", 8).toPandas()
    sizes = dealt.groupby("shard").size()
    assert len(dealt) == rows.count() and len(sizes) == 8 and sizes.max() - sizes.min() <= 1
    assert all(sorted(own.slot) == list(range(len(own))) for _, own in dealt.groupby("shard"))
    many = spark.range(20000).withColumn("shard", F.lit(0))
    before = assign_shards(many, "id", 8, slack=0.25).withColumnRenamed("shard", "old").drop("slot")
    moved = before.join(assign_shards(many, "id", 9, slack=0.25), "id").filter("old <> shard").count()
    assert moved < 0.3 * 20000
    without_keys = spark.createDataFrame([(None, i) for i in range(80)], "id long, n int")
    assert {r["count"] for r in assign_shards(without_keys, "id", 8).groupBy("shard").count().collect()} == {10}


def luhn(number):
    digits = [int(d) for d in number if d.isdigit()][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def test_pseudonyms_keep_formats_and_links(spark):
    # Addresses, numbers and dates are made up for the test.
    texts = {
        "card": "pay 4111 1111 1111 1111, or 4111111111111111.", "not a card": "order 4111111111111112 version 1.2.3",
        "mail": "ask Ann.Lee7@mail.example.com or ann.lee8@mail.example.com!", "phone": "call +1 (017) 555-7713 now",
        "address": "from 192.168.1.10.", "date": "born 1985-03-12, not 1985-02-30, on 12/03/1985", "none": "nothing here", "null": None,
    }
    rows = spark.createDataFrame(list(texts.items()), "kind string, text string")
    new = {r.kind: r.new for r in rows.select("kind", pseudonymized("text", "key").alias("new")).collect()}
    for kind in ("not a card", "none", "null"):
        assert new[kind] == texts[kind]
    shape = lambda text: "".join("9" if c.isdigit() else "a" if c.islower() else "A" if c.isupper() else c for c in text)
    for kind in ("card", "mail", "phone", "date"):
        assert new[kind] != texts[kind] and shape(new[kind]) == shape(texts[kind])
    spaced, plain = new["card"][4:23], new["card"][28:44]
    assert spaced.replace(" ", "") == plain and luhn(plain) and plain != "4111111111111111"
    assert "1985-02-30" in new["date"] and "1985-03-12" not in new["date"]
    assert all(0 <= int(part) < 256 for part in new["address"][5:-1].split("."))


def test_pseudonyms_are_one_to_one(spark):
    numbers = spark.range(3000).select(F.format_string("10.1.%d.%d", (F.col("id") / 250).cast("int"), F.col("id") % 250).alias("text"))
    assert numbers.select(pseudonymized("text", "key").alias("new")).distinct().count() == 3000


def test_quality_counts_and_verdicts(spark):
    prose = [t for t in sample_texts(count=300) if t and len(words_of(t)) > 60 and len(words_of(t)) < 400]
    junk = [" | ".join(t.split()) for t in prose[:5]] + [" ".join(w.upper() + "!!" for w in t.split()) for t in prose[:5]]
    texts = [*prose, *junk, None, "", "same line\nsame line\n\n" * 40]
    docs = documents(spark, texts)
    found = {r.doc_id: r.q for r in docs.select("doc_id", quality("text", "lang", language_references(docs)).alias("q")).collect()}
    for i, text in enumerate(texts):
        words, got = words_of(text), found[i]
        runs = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        times = Counter(runs)
        repeated = {k + step for k, run in enumerate(runs) if times[run] > 1 for step in range(3)}
        lines = [line for line in (text or "").split("\n") if words_of(line)]
        assert got.asDict() | {
            "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum((text or "").count(c) for c in "#*$%&|<>"),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated),
            "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        } == got.asDict()
    kept = [found[i].kept for i in range(len(texts))]
    assert sum(kept[: len(prose)]) >= 0.97 * len(prose) and not any(kept[len(prose) :])


def test_js_distance_bounds():
    assert js_distance(np.array([1, 0]), np.array([0, 5])) == 1.0
    assert js_distance(np.array([2, 4]), np.array([1, 2])) == 0.0 == js_distance(np.zeros(2), np.array([1, 2]))
