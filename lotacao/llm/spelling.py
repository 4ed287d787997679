"""Spelling variants: words that differ by one letter, each led to its most frequent form.

The words form a trie whose edges (node, letter) are a table; a node is named by the letters that lead to it.
States (word, position, node, edited) are joined with the edges of one depth after another. A word without an
edit stands on its own path, so it enters at half its length and needs no join to get there. An edit takes it to
another branch, and from then on only the edge with its next letter will do. A state that ends where a word ends
has found a neighbour. Edits in a word's first half are found in the same way in the trie of reversed words,
which keeps the search out of the crowded nodes near the root.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotacao.llm.words import BASE, powers
from lotacao.plans.workspace import run_folder

LETTER = r"[A-Za-zÀ-ÿ]"
#: Letters of the longest word in the trie, and so its depth. Pairs with a longer word are found by their hashes.
DEPTH = 64


def letter_runs(docs: DataFrame, least_length: int = 7) -> DataFrame:
    """doc_id and word of each run of at least ``least_length`` Latin letters, A-Z in lower case; a null text has none."""
    runs = F.regexp_extract_all("text", F.lit(f"({LETTER}{{{least_length},}})"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


def _letters(position: Column, count: int = 1) -> Column:
    """The ``count`` letters of ``text`` after ``position``; fewer or none at its end."""
    return F.substr("text", position + 1, F.lit(count))


def _ahead(position: Column) -> Column:
    """One of 64 bits, chosen by the letters after ``position``: an edge without it leads to no such word."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(_letters(position, 3)), F.lit(64)))


def _trie_neighbours(words: DataFrame, shortest: int, longest: int) -> DataFrame:
    """Pairs (word, n, near, near_n) of words of up to ``DEPTH`` letters that are one edit apart, each pair once."""
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "trie")
    ways = F.array(*[F.struct(F.lit(back).alias("back"), text.alias("text")) for back, text in ((False, F.col("word")), (True, F.reverse("word")))])
    texts = words.filter(F.col("size") <= DEPTH).select("n", "size", F.inline(ways))
    position, letter = F.col("position"), F.col("letter")
    own, following = _letters(position), _letters(position + 1)
    # A replaced letter gives way to a greater one, so that a pair is found once. A letter is left out of the longer word.
    moves = [
        (F.when(F.col("edited"), letter == own).otherwise(letter > own), position + 1),
        (~F.col("edited") & (letter == following) & (letter != own), position + 2),
    ]
    onward = [F.when(rule & (F.col("ahead").bitwiseAND(_ahead(to)) != 0), to) for rule, to in moves]
    states, depths = None, range(shortest // 2, min(longest, DEPTH) + 1)
    for depth in depths:
        here = texts.filter(f"size div 2 <= {depth} and size >= {depth}").withColumn("node", F.substring("text", 1, depth))
        edges = here.groupBy("back", "node", _letters(F.lit(depth)).alias("letter")).agg(
            F.bit_or(_ahead(F.lit(depth + 1))).alias("ahead"), F.max("n").alias("near_n"))
        entering = here.filter(f"size > {depth} and (not back or (size + 1) div 2 <= {depth})").select(
            "back", "text", "n", F.lit(depth).alias("position"), "node", F.lit(False).alias("edited"))
        waiting = entering if states is None else entering.unionByName(states)
        moved = waiting.join(edges.hint("shuffle_hash"), ["back", "node"]).filter(moves[0][0] | moves[1][0])
        moved.withColumn("position", F.explode(F.array(*onward))).filter("position is not null").select(
            "back", "text", "n", "position", F.concat("node", "letter").alias("node"), F.lit(True).alias("edited"),
            F.when(letter == "", F.col("near_n")).alias("near_n"),
        ).write.parquet(f"{folder}/{depth}")
        states = spark.read.parquet(f"{folder}/{depth}").filter("near_n is null").drop("near_n")
    ended = spark.read.parquet(*[f"{folder}/{depth}" for depth in depths]).filter("near_n is not null")
    word, near = (F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "node"))
    pairs = ended.select("back", word.alias("word"), "n", near.alias("near"), "near_n")
    # Pairs with an equal first half were found in the trie of the words as they are.
    return pairs.filter("not back or left(word, char_length(word) div 2) <> left(near, char_length(word) div 2)").drop("back")


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs (word, n, near, near_n) one edit apart that hold a word of more than ``DEPTH`` letters, each pair once.

    Words that differ in one letter are equal without it, so each word has a hash for each letter left out.
    Only hashes are shuffled; then the words of the pairs found are compared.
    """
    long = words.filter(F.col("size") >= DEPTH).withColumn("id", F.xxhash64("word"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, word in zip(batch.column("id").to_pylist(), batch.column("word").to_pylist(), strict=True):
                letters = np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64)
                sums = np.append(np.uint64(0), np.cumsum(letters * powers(BASE, len(letters))))
                without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(BASE, -1, 1 << 64))
                places = np.arange(len(letters))
                first = places[np.append(True, letters[1:] != letters[:-1])]  # one of equal letters in a row
                # place: the replaced letter; -1 where a whole word is compared with a longer one without a letter.
                columns = {
                    "id": np.full(len(places) + len(first) + 1, own),
                    "hash": np.concatenate([without, without[first], sums[-1:]]).view(np.int64),
                    "place": np.concatenate([places, np.full(len(first) + 1, -1)]),
                    "cut": np.concatenate([places, first, [-1]]),
                }
                yield pa.record_batch(columns)

    hashes = long.select("id", "word").mapInArrow(hashed, "id long, hash long, place long, cut long")
    others = hashes.select("hash", "place", F.col("id").alias("near_id"), F.col("cut").alias("near_cut"))
    pairs = hashes.join(others, ["hash", "place"]).filter("if(place < 0, cut >= 0 and near_cut < 0, id < near_id)")
    named = pairs.join(long.select("id", "word", "n", "size"), "id").join(
        long.select(F.col("id").alias("near_id"), F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("size").alias("near_size")), "near_id")
    without = "concat(left({0}, int(cut)), substr({0}, int(cut) + 2))"
    equal = f"{without.format('word')} = if(place < 0, near, {without.format('near')})"
    return named.filter(f"greatest(size, near_size) > {DEPTH} and {equal}").select("word", "n", "near", "near_n")


def spelling_variants(occurrences: DataFrame, least_length: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of each word that is long and frequent enough.

    ``occurrences`` has a row with ``word`` for each time that a word occurs; nulls are passed over, other columns
    are ignored. Two words are near if one inserted, deleted or replaced code point makes them equal; ``n_near``
    counts the near words. ``form`` is the near word that occurs most often (of equals, the first in code-point
    order), if it occurs at least ``ratio`` times (2 or more) as often as the word; ``form_n`` is its count. ``root`` is where the
    forms lead to in the end, the word itself if it has none.
    """
    spark = occurrences.sparkSession
    folder = run_folder(spark, "spelling")
    counted = occurrences.filter(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted.filter(F.col("n") >= least_count).withColumn("size", F.char_length("word")).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    shortest, longest, most = words.agg(F.min("size"), F.max("size"), F.max("n")).first()
    pairs = _trie_neighbours(words, shortest or 1, longest or 1)
    if longest and longest > DEPTH:
        pairs = pairs.unionByName(_long_neighbours(words))
    both = pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    grouped = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.order") >= ratio * F.col("n")
    grouped.select("word", "n_near", F.when(follows, F.col("best.near")).alias("form"), F.when(follows, -F.col("best.order")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    # Each form is ``ratio`` times as frequent as the one before, which bounds the chain; each round doubles the steps.
    chain = math.log(max(most or 1, 1), ratio)
    for _ in range(math.ceil(math.log2(max(chain, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return words.join(forms, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
