"""A bigram language model whose counts sit in a log-frequency Bloom filter.

Bigram counts are quantised to powers of two; a bigram of level q is entered in the filter once for each
level up to q, and read by probing level after level until one is missing. Its share of its first word's
count is mixed with the word's own add-one probability. The weight of the mixture depends on how
frequent the first word is, and is chosen on documents that the filter has not seen; the final filter has all.

The filter grows with the training texts. It is read in parts of bounded size, one pass over the texts each: a
bigram is looked up in one part only, so the passes' sums add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotacao.llm.words import BASE, WordNumbers, slices
from lotacao.plans.workspace import run_folder

#: Stands for the end of a text, and for what precedes its first word; no word is white space.
END = b"\n"
#: Words whose counts are broadcast; those of the rest are joined, which gives the same scores.
MOST_WORDS = 1 << 21
#: Bits of the filter for each training token, and most bits of a part, which a task holds.
TOKEN_BITS, PART_BITS = 4, 1 << 30
PROBES = 4
SEGMENT_TOKENS = 4_000_000
WEIGHTS = np.array([0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.45, 0.6, 0.75, 0.9])
#: A token with a rare word or predecessor: both hashes and counts (-1: to be joined), and its bigram's estimated count.
_RARE = {"word": "long", "word_n": "long", "before": "long", "before_n": "long", "estimate": "double"}


@dataclass(frozen=True)
class BigramFilter:
    """Segments of packed bits, stored as rows (segment, bits) in a folder."""

    folder: str
    segments: int
    #: Bits of a segment.
    bits: int

    def parts(self, spark: SparkSession) -> Iterator[tuple[int, np.ndarray]]:
        """The first segment of each part, and one row of packed bits per segment."""
        size = max(1, PART_BITS // self.bits)
        rows = spark.read.schema("segment int, bits binary").parquet(self.folder)
        for first in range(0, self.segments, size):
            table = np.zeros((min(size, self.segments - first), self.bits // 8), np.uint8)
            for row in rows.filter(F.col("segment").between(first, first + len(table) - 1)).collect():
                table[row["segment"] - first] = np.frombuffer(row["bits"], np.uint8)
            yield first, table


@dataclass(frozen=True)
class LanguageModel:
    tokens: int
    distinct: int
    #: Hashes, in order, and counts of the words with at least ``least_count`` occurrences.
    hashes: np.ndarray
    counts: np.ndarray
    least_count: int
    filter: BigramFilter
    #: Share of the bigram estimate, by the logarithm of the first word's count.
    weights: np.ndarray


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word with its predecessor; the first follows an end."""
    mixed = hashes * np.uint64(BASE) + np.roll(hashes, 1)
    mixed ^= mixed >> np.uint64(31)
    return mixed * np.uint64(0x94D049BB133111EB)


def _places(pairs: np.ndarray, level: int, bits: int) -> Iterator[np.ndarray]:
    """Bits of a segment that stand for the pairs at a level."""
    mixed = (pairs + np.uint64(level * 0x632BE59BD9B4E019 % (1 << 64))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    first, step = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(33)) | np.uint64(1)
    for probe in range(PROBES):
        yield ((first + np.uint64(probe) * step) % np.uint64(bits)).astype(np.int64)


def _flat(texts: list[bytes | None]) -> tuple[list[bytes], np.ndarray]:
    """Words of all texts, each text with its end, and the number of tokens of each."""
    split = [(t or b"").lower().split() for t in texts]
    return [w for words in split for w in (*words, END)], np.array([len(words) + 1 for words in split])


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word, by ``hash``; ends count as a word. ``texts`` has one binary column."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, totals, restarts = WordNumbers(300_000), np.zeros(0, np.int64), 0

        def rows(hashes: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(hashes.view(np.int64)), pa.array(totals)], names=["hash", "n"])

        hashes = words.hashes
        for batch in batches:
            for _, part in slices(batch.column(0), 1_500_000):
                numbers = words.numbers(_flat(part)[0])
                if words.restarts > restarts:
                    yield rows(hashes)
                    totals, restarts = np.zeros(0, np.int64), words.restarts
                hashes = words.hashes
                fresh = np.bincount(numbers, minlength=len(hashes))
                fresh[: len(totals)] += totals
                totals = fresh
        if len(totals):
            yield rows(hashes)

    return texts.mapInArrow(counted, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def bigram_filter(texts: DataFrame, tokens: int) -> BigramFilter:
    """The log-frequency Bloom filter of all bigrams, built in segments and kept in the shared folder."""
    segments = tokens // SEGMENT_TOKENS + 1
    bits = max(1 << 10, TOKEN_BITS * tokens // segments // 8 * 8)

    def paired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, held = WordNumbers(300_000), [], 0

        def parts() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            segment = (found % np.uint64(segments)).astype(np.int32)
            order = np.argsort(segment, kind="stable")
            edges = np.searchsorted(segment[order], np.arange(segments + 1))
            found, counts = found[order], counts[order].astype("<u4")
            rows = [(k, found[a:b].tobytes(), counts[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)) if a < b]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["segment", "pairs", "counts"])

        for batch in batches:
            for _, part in slices(batch.column(0), 1_500_000):
                waiting.append(_pairs(words.hashed(_flat(part)[0])))
                held += len(waiting[-1])
                if held > 2_000_000:
                    yield parts()
                    waiting, held = [], 0
        if waiting:
            yield parts()

    def entered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = None, []

        def segment() -> pa.RecordBatch:
            pairs, counts = (np.concatenate(c) for c in zip(*waiting, strict=True))
            found, inverse = np.unique(pairs, return_inverse=True)
            counts = np.bincount(inverse, counts)
            row, level = np.zeros(bits, np.uint8), 0
            while (more := counts >= 1 << level).any():
                for places in _places(found[more], level, bits):
                    row[places] = 1
                level += 1
            return pa.record_batch([pa.array([number], pa.int32()), pa.array([np.packbits(row).tobytes()], pa.binary())], names=["segment", "bits"])

        for batch in batches:
            for value, pairs, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if value != number and number is not None:
                    yield segment()
                    waiting = []
                number = value
                waiting.append((np.frombuffer(pairs, np.uint64), np.frombuffer(counts, "<u4")))
        if number is not None:
            yield segment()

    parts = texts.mapInArrow(paired, "segment int, pairs binary, counts binary")
    rows = parts.repartition(min(segments, 1000), "segment").sortWithinPartitions("segment").mapInArrow(entered, "segment int, bits binary")
    folder = run_folder(texts.sparkSession, "bigrams")
    rows.write.parquet(folder)
    return BigramFilter(folder, segments, bits)


class _Reader:
    """Looks words and pairs up in a model and one part of its filter, inside a task."""

    def __init__(self, model: LanguageModel, first: int, part: np.ndarray):
        self.model, self.first, self.part = model, first, part
        self.words, self.restarts = WordNumbers(300_000), 0
        self.known = np.zeros(0, np.int64)

    def read(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash and count of each word (-1: not in the model's table), its bigram's estimated count, and whether this part has it."""
        model, numbers = self.model, self.words.numbers(words)
        if self.words.restarts > self.restarts:
            self.known, self.restarts = np.zeros(0, np.int64), self.words.restarts
        new = self.words.hashes[len(self.known) :]
        if len(new):
            absent = 0 if model.least_count == 1 else -1  # a table of all words tells which were never seen
            at = np.minimum(np.searchsorted(model.hashes, new), max(len(model.hashes) - 1, 0))
            counts = np.where(model.hashes[at] == new, model.counts[at], absent) if len(model.hashes) else np.full(len(new), absent)
            self.known = np.append(self.known, counts)
        hashes = self.words.hashes[numbers]
        pairs, estimate = _pairs(hashes), np.zeros(len(words))
        segment = (pairs % np.uint64(model.filter.segments)).astype(np.int64) - self.first
        here = (segment >= 0) & (segment < len(self.part))
        bits, flat, left, level = model.filter.bits, self.part.reshape(-1), np.flatnonzero(here), 0
        while len(left):
            base = segment[left] * bits
            present = np.ones(len(left), bool)
            for places in _places(pairs[left], level, bits):
                places += base
                present &= (flat[places >> 3] >> (7 - (places & 7)) & 1).astype(bool)
            left = left[present]
            estimate[left] = 1 << level
            level += 1
        return hashes, self.known[numbers], estimate, here


def _rare_tokens(hashes: np.ndarray, counts: np.ndarray, estimate: np.ndarray, chosen: np.ndarray) -> list[pa.Array]:
    """Columns of ``_RARE`` for the chosen tokens.

    A word that needs no join has the other one's hash, so that frequent words don't gather in one partition.
    """
    words, before = hashes.view(np.int64)[chosen], np.roll(hashes, 1).view(np.int64)[chosen]
    word_n, before_n = counts[chosen], np.roll(counts, 1)[chosen]
    columns = np.where(word_n < 0, words, before), word_n, np.where(before_n < 0, before, words), before_n, estimate[chosen]
    return [pa.array(c) for c in columns]


def _with_mixture(tokens: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Rare tokens with their word's count ``n``, own probability ``own``, bigram's ``share`` and weight class ``kind``."""
    rare = counts.filter(F.col("n") < model.least_count)
    for key in ("word", "before"):
        count = F.when(F.col(f"{key}_n") < 0, F.coalesce("found", F.lit(0))).otherwise(F.col(f"{key}_n"))
        tokens = tokens.join(rare.select(F.col("hash").alias(key), F.col("n").alias("found")), key, "left").withColumn(f"{key}_n", count).drop("found")
    before = F.greatest("before_n", F.lit(1))
    return tokens.withColumns({
        "n": F.col("word_n"), "own": (F.col("word_n") + 1) / F.lit(float(model.tokens + model.distinct + 1)),
        "share": F.least(F.col("estimate") / before, F.lit(1.0)), "kind": F.length(F.bin(before)) - 1})


def _shared_parts(spark: SparkSession, model: LanguageModel) -> Iterator[Broadcast]:
    """The model with the first segment and the bits of one part of its filter after the other, for tasks."""
    for first, part in model.filter.parts(spark):
        shared = spark.sparkContext.broadcast((model, first, part))
        yield shared
        shared.destroy()  # the pass is written; the driver's copy goes too


def _best_weights(texts: DataFrame, model: LanguageModel, counts: DataFrame) -> np.ndarray:
    """For each weight class the weight that gives the texts the highest probability."""
    total = np.zeros((64, len(WEIGHTS)))
    for shared in _shared_parts(texts.sparkSession, model):
        for row in _weight_scores(texts, shared, model, counts).collect():
            total[row["kind"]] += row["scores"]
    return WEIGHTS[total.argmax(axis=1)]


def _weight_scores(texts: DataFrame, shared: Broadcast, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Per weight class ``kind``: ``scores``, the log10 probability that each weight gives to the words whose bigrams the part has."""
    fields = [("kind", pa.int32()), ("scores", pa.list_(pa.float64())), *((c, pa.float64() if t == "double" else pa.int64()) for c, t in _RARE.items())]

    def rows(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.record_batch([columns.get(c, pa.nulls(size, t)) for c, t in fields], schema=pa.schema(fields))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, sums = _Reader(*shared.value), np.zeros((64, len(WEIGHTS)))
        for batch in batches:
            for _, part in slices(batch.column(0), 1_500_000):
                hashes, known, estimate, here = reader.read(_flat(part)[0])
                before = np.roll(known, 1)
                whole = (known >= 0) & (before >= 0)
                if (rare := here & ~whole).any():
                    yield rows(dict(zip(_RARE, _rare_tokens(hashes, known, estimate, rare), strict=True)))
                known, before, estimate = (c[here & whole] for c in (known, np.maximum(before, 1), estimate))
                own, share = (known + 1) / (reader.model.tokens + reader.model.distinct + 1), np.minimum(estimate / before, 1)
                for k, weight in enumerate(WEIGHTS):
                    sums[:, k] += np.bincount(np.log2(before).astype(np.int64), np.log10(weight * share + (1 - weight) * own), 64)
        yield rows({"kind": pa.array(np.arange(64, dtype=np.int32)), "scores": pa.array(sums.tolist(), fields[1][1])})

    folder = run_folder(texts.sparkSession, "weights")
    schema = ", ".join(["kind int", "scores array<double>", *(f"{c} {t}" for c, t in _RARE.items())])
    texts.mapInArrow(scored, schema).write.parquet(folder)
    found = texts.sparkSession.read.schema(schema).parquet(folder)
    each = F.array(*(F.log10(F.lit(float(w)) * F.col("share") + F.lit(float(1 - w)) * F.col("own")) for w in WEIGHTS))
    rare = _with_mixture(found.filter("scores IS NULL").select(*_RARE), model, counts).select("kind", each.alias("scores"))
    both = found.filter("scores IS NOT NULL").select("kind", "scores").union(rare)
    return both.groupBy("kind").agg(F.array(*(F.sum(F.col("scores")[k]) for k in range(len(WEIGHTS)))).alias("scores"))


def train(docs: DataFrame) -> tuple[LanguageModel, DataFrame]:
    """A model of the texts of ``docs`` (doc_id, text), and the counts of all its words.

    One document in eight, by its doc_id's hash, chooses the weights with a filter of the others; the model's
    filter has all. Counts and filters are kept in the shared folder of ``spark.checkpoint.dir``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("binary").alias("text"))
    chooses = F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0
    folder = run_folder(spark, "words")
    word_counts(texts).write.parquet(folder)
    counts = spark.read.schema("hash long, n long").parquet(folder)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    levels = {r["level"]: r["count"] for r in counts.groupBy(F.floor(F.log2("n")).alias("level")).count().collect()}
    level = 0
    while sum(n for k, n in levels.items() if k >= level) > MOST_WORDS:
        level += 1
    frequent = counts.filter(F.col("n") >= 1 << level).toArrow()
    hashes = frequent.column("hash").to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    bigrams = bigram_filter(docs.filter(~chooses).select(F.col("text").cast("binary")), tokens)
    model = LanguageModel(tokens, distinct, hashes[order], frequent.column("n").to_numpy()[order], 1 << level, bigrams, np.zeros(64))
    weights = _best_weights(docs.filter(chooses).select(F.col("text").cast("binary")), model, counts)
    return replace(model, filter=bigram_filter(texts, tokens), weights=weights), counts


def score(docs: DataFrame, model: LanguageModel, counts: DataFrame) -> DataFrame:
    """Per document: doc_id, n_tokens, n_known, base_score and score, with logarithms to base 10.

    ``base_score`` sums the add-one probabilities of the words and the end; ``score`` is the text's
    probability by the whole model. A null text counts as empty. Rows may share a doc_id or have none. Words under
    the model's least count, also as predecessors, take their counts from ``counts`` by a join.
    """
    spark, places = docs.sparkSession, model.tokens + model.distinct + 1
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scored(shared: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Reader(*shared.value)
        for batch in batches:
            for at, part in slices(batch.column(1), 1_500_000):
                words, sizes = _flat(part)
                hashes, counts, estimate, here = reader.read(words)
                before = np.roll(counts, 1)
                read = here & (counts >= 0) & (before >= 0)
                unread, before = here & ~read, np.maximum(before, 1)
                weight, own = reader.model.weights[np.log2(before).astype(np.int64)], (np.maximum(counts, 0) + 1) / places
                mixed = weight * np.minimum(estimate / before, 1) + (1 - weight) * own
                starts = np.cumsum(sizes) - sizes
                n_tokens, n_known = (np.add.reduceat(x.astype(np.int64), starts) for x in (here, read & (counts > 0)))
                sums = [np.add.reduceat(np.where(read, x, 0), starts) for x in (np.log10(own), np.log10(mixed))]
                ends = np.append(0, np.cumsum(np.add.reduceat(unread.astype(np.int64), starts))).astype(np.int32)
                later = pa.StructArray.from_arrays(_rare_tokens(hashes, counts, estimate, unread), list(_RARE))
                digests = pa.array([xxhash.xxh3_128_digest(t or b"") for t in part], pa.binary())
                yield pa.record_batch([batch.column(0).slice(at, len(part)), digests, *map(pa.array, (n_tokens, n_known, *sums)), pa.ListArray.from_arrays(pa.array(ends), later)],
                                      names=["doc_id", "digest", "n_tokens", "n_known", "base_score", "score", "rest"])

    folder, passes = run_folder(spark, "scores"), 0
    schema = f"doc_id {kind}, digest binary, n_tokens long, n_known long, base_score double, score double, rest array<struct<{', '.join(f'{c} {t}' for c, t in _RARE.items())}>>"
    for shared in _shared_parts(spark, model):
        docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(partial(scored, shared), schema).write.mode("append").parquet(folder)
        passes += 1
    found = spark.read.schema(schema).parquet(folder)
    rare = _with_mixture(found.select("doc_id", "digest", F.inline("rest")), model, counts)
    sums = ["n_tokens", "n_known", "base_score", "score"]
    weight = F.array(*(F.lit(float(w)) for w in model.weights))[F.col("kind")]
    more = rare.select("doc_id", "digest", F.lit(0).alias("rows"), F.lit(0).alias("n_tokens"), (F.col("n") > 0).cast("long").alias("n_known"),
                       F.log10("own").alias("base_score"), F.log10(weight * F.col("share") + (1 - weight) * F.col("own")).alias("score"))
    summed = found.select("doc_id", "digest", F.lit(1).alias("rows"), *sums).union(more).groupBy("doc_id", "digest").agg(
        (F.sum("rows") / passes).cast("long").alias("rows"), *(F.sum(c).alias(c) for c in sums))
    # Equal rows were added up; each gets its part back.
    each = [(F.col(c) / F.col("rows")).cast("long" if c.startswith("n_") else "double").alias(c) for c in sums]
    return summed.select("doc_id", *each, F.explode(F.sequence(F.lit(1), "rows"))).drop("col")
