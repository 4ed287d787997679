import random
from collections import Counter

from lotacao.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(occurrences, least_length, ratio):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= least_length and c >= 2}
    around = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, found in around.items():
        best = min(found, key=lambda v: (-n[v], v.encode()), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(around[w]), n[form[w]] if form[w] else 0) for w in n)


def found(spark, occurrences, **options):
    rows = spark.createDataFrame([(w, -1) for w in occurrences], "word string, n int").repartition(5)
    result = spelling.spelling_variants(rows, **options).collect()
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in result)


def made_up_words(seed, letters, lengths, count):
    """Words and their misspellings, made up for the test, each with a random number of occurrences."""
    draw = random.Random(seed)
    words = []
    for _ in range(count):
        word = "".join(draw.choices(letters, k=draw.choice(lengths)))
        for _ in range(draw.randint(1, 3)):
            words += [word] * draw.choice([1, 2, 3, 20, 40, 300])
            at = draw.randrange(len(word))
            word = word[:at] + draw.choice(["", draw.choice(letters), word[at] + draw.choice(letters)]) + word[at + 1 :]
    return words


def test_variants_equal_brute_force(spark):
    words = made_up_words(1, "aabé😀", range(3, 9), 120) + [None, None, ""]
    result = found(spark, words, least_length=3, ratio=4)
    assert result == expected(words, 3, 4)
    assert any(r[1] and r[1] != r[2] for r in result)  # chains of forms


def test_words_beyond_the_trie(spark):
    words = made_up_words(2, "ab", [5, 63, 64, 65, 66], 30) + ["x" * n for n in (63, 64, 65, 66, 5000, 5001) for _ in range(n // 20)]
    assert found(spark, words, least_length=3) == expected(words, 3, 10)


def test_no_words(spark):
    assert found(spark, []) == [] and found(spark, ["seldomly"]) == []


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Straßenbahn ÉCOLE-école abc9defghijk"), (2, None), (3, "")], "doc_id long, text string")
    rows = spelling.letter_runs(docs, 5).collect()
    assert [tuple(r) for r in rows] == [(1, "straßenbahn"), (1, "École"), (1, "école"), (1, "defghijk")]
