import random

from lotacao.llm.quality import language_references, quality


def prose(seed, letters, count):
    """Texts of a made-up language: a few very frequent words among many rare ones."""
    draw = random.Random(seed)
    words = ["".join(draw.choices(letters, k=draw.randint(2, 8))) for _ in range(300)]
    return [" ".join(draw.choices(words, [300 / (k + 1) for k in range(300)], k=150)) for _ in range(count)]


def kept(spark, rows):
    docs = spark.createDataFrame([(i, lang, text) for i, (lang, text) in enumerate(rows)], "doc_id long, lang string, text string").repartition(4)
    judged = docs.select("doc_id", quality("text", "lang", language_references(docs))["kept"].alias("kept"))
    return [r.kept for r in judged.orderBy("doc_id").collect()]


def test_copies_count_once_in_a_reference(spark):
    rows = [("xa", t) for t in prose(1, "abdeilnorst", 60)]
    copy = " ".join(f"{k % 97}copied{k}" for k in range(150))
    assert sum(kept(spark, rows + [("xa", copy)] * 3000)[:60]) >= 58


def test_small_languages_are_not_measured_by_large_ones(spark):
    large = [("xa", t) for t in prose(1, "abdeilnorst", 6000)]
    some, few = [("xb", t) for t in prose(2, "cfghjkmpquvw", 20)], [("xc", t) for t in prose(3, "xyzåäö", 2)]
    junk = ("xb", " ".join(f"#{k}|" for k in range(150)))
    found = kept(spark, [*some, *few, junk, *large])
    assert all(found[:22]) and not found[22]


def test_verdicts_do_not_turn_as_a_language_grows(spark):
    texts = prose(2, "cfghjkmpquvw", 40)
    for count in (1, 3, 8, 12, 14, 20, 40):
        assert all(kept(spark, [("xb", t) for t in texts[:count]]))
