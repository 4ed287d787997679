import hashlib

import numpy as np
import xxhash

from lotacao.llm import queries, simhash
from lotacao.llm.passages import without_repeats
from tests.llm.samples import documents, lowered, sample_texts, words_of


def expected_fingerprint(text):
    words = words_of(lowered(text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def expected_components(prints):
    component = list(range(len(prints)))
    for i, one in enumerate(prints):
        for j in range(i):
            if (one ^ prints[j]).bit_count() <= 3 and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    return component


def test_near_duplicates_equal_brute_force(spark):
    found = sorted(simhash.near_duplicates(documents(spark)).collect())
    prints = [expected_fingerprint(t) for t in sample_texts()]
    assert [int(r.fingerprint, 16) for r in found] == prints
    assert [r.component_id for r in found] == expected_components(prints)


def test_trees_link_all_neighbours_however_deep(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_ROWS", 300)
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 1 << 63, 400)
    flips = np.array([sum(1 << int(b) for b in draw.choice(63, 2, replace=False)) for _ in range(1600)])
    prints = sorted({*centres.tolist(), *(np.repeat(centres, 4) ^ flips).tolist()})
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")).collect()
    assert all((a ^ b).bit_count() <= 60 for a, b in links)
    leader = {p: p for p in prints}

    def root(p):
        while leader[p] != p:
            p = leader[p]
        return p

    for a, b in links:
        leader[max(root(a), root(b))] = min(root(a), root(b))
    place, found = {p: i for i, p in enumerate(prints)}, expected_components(prints)
    assert [place[root(p)] for p in prints] == found


def test_repeated_passages_equal_brute_force(spark):
    rows = sorted(without_repeats(documents(spark), width=20).select("doc_id", "text", "kept_text", "n_removed").collect())
    seen, removed = set(), 0
    for row in rows:
        words = words_of(row.text)
        gone = set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone) if gone else row.text
        assert (row.kept_text, row.n_removed) == (kept, len(gone))
        removed += len(gone)
    assert removed > 100


def test_digests_of_odd_endings(spark, scratch_dir):
    # Characters that end a line for some tools but belong to words here.
    texts = ["two words \u2028", "one \x85", " \u2029 ", "a\n", "", None]
    documents(spark, texts).write.parquet(f"{scratch_dir}/documents.parquet")
    for row, text in zip(sorted(queries.repeated_passages(spark, scratch_dir).collect()), texts, strict=True):
        kept = words_of(text)
        assert (row.n_words, row.kept_sha256) == (len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())


def test_empty_tables(spark):
    nothing = documents(spark).limit(0)
    assert simhash.near_duplicates(nothing).count() == 0
    assert without_repeats(nothing).count() == 0
