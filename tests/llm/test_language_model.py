import numpy as np

from lotacao.llm import language_model
from tests.llm.samples import documents, sample_texts


def test_filter_in_parts_scores_as_in_one(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 2000)
    monkeypatch.setattr(language_model, "MOST_WORDS", 100)  # so that rare words are joined
    docs = documents(spark, sample_texts(count=150))
    model, counts = language_model.train(docs)
    scores = lambda: language_model.score(docs, model, counts).toPandas().set_index("doc_id").sort_index()
    whole = scores()
    monkeypatch.setattr(language_model, "PART_BITS", 3 * model.filter.bits)
    assert len(list(model.filter.parts(spark))) > 2
    parts = scores()
    assert (parts[["n_tokens", "n_known"]] == whole[["n_tokens", "n_known"]]).all(axis=None) and np.allclose(parts, whole)


def test_filter_has_the_bigrams_of_every_training_document(spark):
    # Each document has word pairs of its own.
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(64)]
    docs = documents(spark, texts)
    assert 0 < docs.filter("pmod(xxhash64(doc_id), 8) = 0").count() < 64
    model, _ = language_model.train(docs)
    (first, part), = model.filter.parts(spark)
    reader = language_model._Reader(model, first, part)
    for text in texts:
        assert (reader.read([*text.encode().split(), language_model.END])[2] >= 1).all()


def test_rows_that_share_a_doc_id_or_have_none_keep_their_scores(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SEGMENT_TOKENS", 2000)
    monkeypatch.setattr(language_model, "MOST_WORDS", 100)
    texts = sample_texts(count=60)
    model, counts = language_model.train(documents(spark, texts))
    monkeypatch.setattr(language_model, "PART_BITS", 3 * model.filter.bits)
    scores = lambda docs: language_model.score(docs, model, counts).collect()
    alone = {r.doc_id: r[1:] for r in scores(documents(spark, texts))}
    named = [(None if i < 3 else 7 if i < 12 else i, i) for i in [*range(60), 9, 9, 40]]
    found = scores(spark.createDataFrame([(name, texts[i]) for name, i in named], "doc_id long, text string").repartition(3))
    order = lambda rows: sorted(rows, key=lambda r: (r[0] is not None, r))
    expected = order([(name, *alone[i]) for name, i in named])
    assert [r[0] for r in order(map(tuple, found))] == [r[0] for r in expected]
    assert np.allclose([r[1:] for r in order(map(tuple, found))], [r[1:] for r in expected])


def test_scores_do_not_depend_on_how_many_words_are_broadcast(spark, monkeypatch):
    docs = documents(spark, sample_texts(count=150))

    def scores():
        model, counts = language_model.train(docs.filter("doc_id % 5 > 0"))
        return model, language_model.score(docs, model, counts).toPandas().set_index("doc_id").sort_index()

    model, whole = scores()
    monkeypatch.setattr(language_model, "MOST_WORDS", 50)
    smaller, joined = scores()
    assert model.least_count == 1 < smaller.least_count and (model.weights == smaller.weights).all()
    assert (joined[["n_tokens", "n_known"]] == whole[["n_tokens", "n_known"]]).all(axis=None) and np.allclose(joined, whole)
