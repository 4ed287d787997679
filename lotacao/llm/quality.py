"""Quality rules: counting rules, then the distance of a text's character and word histograms from its language.

References are the histograms of all distinct texts of a language: shares of character classes, and of
its most frequent words. A document whose own histogram lies too far from its language, by
Jensen-Shannon distance, is rejected, unless it is too short for its histogram to mean much.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotacao.llm.words import BASE, slices
from lotacao.plans.workspace import run_folder

#: Characters that count as symbols.
SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\x0b\x0c\r"
_COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _class_of_bytes() -> np.ndarray:
    """One row per class (small, capital, digit, white space, punctuation, symbol, other script), one column per byte."""
    table = np.zeros((7, 256), np.int64)
    for byte in range(256):
        letter = chr(byte)
        if byte >= 0x80:
            table[6, byte] = byte >= 0xC0  # the first byte of a character stands for it
        elif letter.isalpha():
            table[int(letter.isupper()), byte] = 1
        elif letter.isdigit():
            table[2, byte] = 1
        elif byte in _WHITE:
            table[3, byte] = 1
        else:
            table[4 if letter in ".,;:'\"!?()-" else 5, byte] = 1
    return table


CLASSES = _class_of_bytes()


@dataclass(frozen=True)
class Limits:
    """Bounds of the rules.

    Distances lie between 0 and 1. A histogram of n words strays from its language by chance, about as
    1 / sqrt(n), so each bound is a base plus an allowance over sqrt(n). A reference of few words strays in the
    same way, and its most frequent words are partly a matter of chance, so it widens both bounds.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    least_words_to_compare: int = 50
    class_distance: float = 0.20
    class_allowance: float = 0.8
    word_distance: float = 0.36
    word_allowance: float = 1.0
    reference_allowance: float = 3.0


def js_distance(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, with logarithms to base 2; 0 if one is empty."""
    if not p.sum() or not q.sum():
        return 0.0
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = [np.where(x > 0, x * np.log2(x / middle), 0).sum() for x in (p, q)]
    return float(np.sqrt(max(sum(parts) / 2, 0)))


def _byte_counts(text: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(text, np.uint8), minlength=256)


def distinct_texts(texts: DataFrame) -> DataFrame:
    """``texts`` (lang, text) with each text once per language.

    Only texts whose hash occurs twice or more are grouped, so the others need not be moved. Those hashes are
    kept in the shared folder of ``spark.checkpoint.dir``.
    """
    spark, marked = texts.sparkSession, texts.withColumn("hash", F.xxhash64("lang", "text"))
    folder = run_folder(spark, "repeated_texts")
    marked.groupBy("hash").count().filter("count > 1").select("hash").write.parquet(folder)
    repeated = spark.read.schema("hash long").parquet(folder)
    single = marked.join(repeated, "hash", "left_anti").select("lang", "text")
    return single.union(marked.join(repeated, "hash", "left_semi").select("lang", "text").distinct())


def language_references(docs: DataFrame, common: int = 100, least_words: int = Limits.least_words_to_compare) -> dict[str | None, tuple[np.ndarray, dict[bytes, int], np.ndarray]]:
    """Per language: class histogram, the ``common`` most frequent words with their places, and their counts.

    The last count is that of all other words. Languages with under ``least_words`` words have no reference: none of
    their texts is long enough to be compared.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str | None, Counter] = defaultdict(Counter)
        classes: dict[str | None, np.ndarray] = defaultdict(lambda: np.zeros(7, np.int64))

        def rows() -> pa.RecordBatch:
            found = [(lang, w, -1, n) for lang, c in words.items() for w, n in c.items()]
            found += [(lang, None, k, int(n)) for lang, c in classes.items() for k, n in enumerate(c)]
            found += [(lang, None, 7, c.total()) for lang, c in words.items()]
            words.clear()
            classes.clear()
            columns = zip(*found, strict=True)
            kinds = (pa.string(), pa.binary(), pa.int32(), pa.int64())
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "word", "class", "n"])

        for batch in batches:
            langs = batch.column(0).to_pylist()
            for start, texts in slices(batch.column(1)):
                for lang, text in zip(langs[start:], texts, strict=False):
                    if text:
                        words[lang].update(text.lower().split())
                        classes[lang] += CLASSES @ _byte_counts(text)
                if sum(map(len, words.values())) > 500_000:
                    yield rows()
        if words:
            yield rows()

    texts = distinct_texts(docs.select(F.col("lang").cast("string"), F.col("text").cast("binary")))
    counts = texts.mapInArrow(counted, "lang string, word binary, class int, n long").groupBy("lang", "word", "class").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang", "class").orderBy(F.desc("n"), "word")
    total = F.max(F.when(F.col("class") == 7, F.col("n"))).over(Window.partitionBy("lang"))
    top = (
        counts.withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= common)
        .withColumn("total", total)
        .filter(F.col("total") >= least_words)
        .collect()
    )
    by_lang = defaultdict(list)
    for row in top:
        by_lang[row["lang"]].append(row)
    references = {}
    for lang, own in by_lang.items():
        frequent = sorted((r["place"], bytes(r["word"]), r["n"]) for r in own if r["class"] == -1)
        shares = np.array([n for _, _, n in frequent])
        classes = np.array([n for _, n in sorted((r["class"], r["n"]) for r in own if 0 <= r["class"] < 7)])
        references[lang] = classes, {w: k for k, (_, w, _) in enumerate(frequent)}, np.append(shares, own[0]["total"] - shares.sum())
    return references


def _repeated_words(words: list[bytes]) -> int:
    """Words in runs of three that occur twice or more."""
    if len(words) < 4:
        return 0
    # Hashes of bytes hold within a process, which is enough within a text.
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = (hashes[:-2] * np.uint64(BASE) + hashes[1:-1]) * np.uint64(BASE) + hashes[2:]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    covered = np.zeros(len(words), bool)
    at = order[np.append(same, False) | np.append(False, same)]
    for step in range(3):
        covered[at + step] = True
    return int(covered.sum())


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(_WHITE)]
    return len(lines) - len(set(lines))


def quality(text: str | Column, lang: str | Column, references: dict, limits: Limits = Limits()) -> Column:
    """A struct of the counts, base_failed, both distances and the verdict ``kept`` of each text.

    A null text counts as empty and fails. In a language without a reference the counting rules decide alone,
    and the distances are 0.
    """

    @F.arrow_udf(f"{_COUNTS}, base_failed boolean, class_distance double, word_distance double, kept boolean")
    def judged(texts: pa.Array, langs: pa.Array) -> pa.Array:
        rows = []
        langs = langs.to_pylist()
        for start, part in slices(texts):
            for own, text in zip(langs[start:], (t or b"" for t in part), strict=False):
                words, counts = text.split(), _byte_counts(text)
                n, repeated = len(words), _repeated_words(words)
                failed = n < limits.least_words or 100 * repeated > limits.most_repeated_percent * n
                reference = references.get(own)
                classes = CLASSES @ counts
                frequent = Counter(text.lower().split())
                by_class = by_word = widened = 0.0
                if reference:
                    shares_of_classes, places, shares = reference
                    seen = np.array([frequent[w] for w in places])
                    by_class = js_distance(classes, shares_of_classes)
                    by_word = js_distance(np.append(seen, n - seen.sum()), shares)
                    widened = limits.reference_allowance / shares.sum() ** 0.5
                root = max(n, 1) ** 0.5
                far = n >= limits.least_words_to_compare and (
                    by_class > limits.class_distance + limits.class_allowance / root + widened
                    or by_word > limits.word_distance + limits.word_allowance / root + widened
                )
                chars = len(text) - int(counts[0x80:0xC0].sum()) - int(counts[list(_WHITE)].sum())
                rows.append((n, chars, int(counts[list(SYMBOLS)].sum()), _duplicate_lines(text), repeated, failed, by_class, by_word, not failed and not far))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "class_distance", "word_distance", "kept"]
        kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
        columns = zip(*rows, strict=True) if rows else [[]] * 9
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    as_column = [F.col(c) if isinstance(c, str) else c for c in (text, lang)]
    return judged(as_column[0].cast("binary"), as_column[1].cast("string"))
