import os

import numpy as np
from tokenizers import Tokenizer

from lotacao.llm.packing import fill, pack_documents
from lotacao.llm.pieces import decoded_text, sampled_pieces
from lotacao.llm.token_counts import token_count
from tests.llm.samples import documents, sample_texts

FOLDER = os.environ.get("TOKENIZER_DIR", "")


def best_fit(lengths, capacity=256):
    """Sequences that best fit makes of all pieces, longest first."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is None:
            gaps.append(capacity - length)
        else:
            gaps[gaps.index(gap)] -= length
    return len(gaps)


def test_token_counts_equal_the_tokenizer_library(spark):
    path = f"{FOLDER}/byte_bpe_50k.json"
    library, texts = Tokenizer.from_file(path), [*sample_texts(), " a  b \n\n c\x1c\x85 d　", "aaaaaaa <|endoftext|> <|endoftext|>"]
    found = {r.doc_id: r.n for r in documents(spark, texts).select("doc_id", token_count("text", path).alias("n")).collect()}
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts)}


def test_packed_pieces_hold_every_token_once_and_fill_sequences(spark):
    path = f"{FOLDER}/word_bpe_49k.json"
    library, texts = Tokenizer.from_file(path), sample_texts()
    pieces = pack_documents(documents(spark), path, capacity=256).toPandas()
    documents_ids = pieces.sort_values(["doc_id", "piece"]).groupby("doc_id").ids.apply(b"".join)
    for doc_id, text in enumerate(texts):
        assert documents_ids[doc_id] == np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
    ordered = pieces.sort_values(["sequence_id", "offset"])
    lengths = ordered.groupby("sequence_id").length
    assert (lengths.cumsum() - ordered.length == ordered.offset).all() and lengths.sum().max() <= 256
    assert pieces.sequence_id.nunique() <= 1.02 * best_fit(pieces.length)
    assert (pieces[pieces.duplicated("doc_id", keep=False)].groupby("doc_id").length.max() == 256).all()


def test_fill_finds_singles_pairs_and_triples():
    sequence, offset = fill(np.array([10, 7, 3, 6, 2, 2, 5, 3, 1, 1]), 10, last=True)
    totals = np.bincount(sequence, [10, 7, 3, 6, 2, 2, 5, 3, 1, 1])
    assert totals.tolist() == [10, 10, 10, 10] and sorted(offset)[:4] == [0, 0, 0, 0]
    assert fill(np.array([6, 6]), 10, last=False)[0].tolist() == [-1, -1]


def test_empty_table_packs_to_nothing(spark):
    assert pack_documents(documents(spark).limit(0), f"{FOLDER}/word_bpe_49k.json").count() == 0


def test_sampled_segmentations_are_reproducible_and_decode_to_the_text(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    texts = [*sample_texts(), "a literal ▁ mark", "  two  spaces  "]
    encoded = lambda seed: documents(spark, texts).select("doc_id", "text", sampled_pieces("text", "doc_id", path, seed).alias("pieces"))
    rows = encoded(0).withColumn("back", decoded_text("pieces", path)).collect()
    assert all(r.back == r.text for r in rows) and len(rows) == len(texts)
    again = {r.doc_id: r.pieces for r in encoded(0).coalesce(1).collect()}
    assert all(again[r.doc_id] == r.pieces for r in rows)
    assert any(again[r.doc_id] != r.pieces for r in encoded(1).collect())
