"""BPE encoding against the tokenizers library, decoding as a round trip, and token attribution."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordkit.llm.attribution import line_tokens, tokens_by_section
from recordkit.llm.bpe import BytePairCodec, decode_documents, default_vocabulary, encode_documents, round_trip_documents

DOCS = "doc_id long, text string, token_ids string"


@pytest.fixture(scope="module")
def codec() -> BytePairCodec:
    return BytePairCodec(Path(default_vocabulary()).read_text(encoding="utf-8"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_vocabulary())


def test_tokens_equal_the_library(codec, library):
    rng = random.Random(4)
    parts = [*"aaabcdeth  \n\t'sSd1239éß日本 \x1c\x85\xa0　🙂́.,!", "<|endoftext|>", "'re", " the", "aaaa", "ing"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(3000)]
    texts += ["", "a" * 5000, "xq" * 3000, "\n" * 999, "zebra" * 60]
    want = library.encode_batch(texts, add_special_tokens=False)
    for text, ids, encoding in zip(texts, codec.encode(texts), want):
        assert ids.tolist() == encoding.ids, repr(text)
        assert codec.decode(ids) == library.decode(encoding.ids, skip_special_tokens=False) == text


def test_merging_side_by_side_and_alone_agree(codec):
    rng = random.Random(5)
    pieces = ["".join(rng.choices("aeinorst", k=rng.randint(1, 64))) for _ in range(3000)]
    for piece, ids in zip(pieces, codec.encode(pieces)):
        assert ids.tolist() == codec.merge(piece.encode())


def test_long_words_are_forgotten(codec):
    rng = random.Random(6)
    for _ in range(12):
        word = "".join(rng.choices("abcdefgh", k=500_000))
        assert codec.decode(next(codec.encode([word]))) == word
    assert codec.known_bytes <= 5_000_000


def test_documents_round_trip(spark):
    rows = [(1, "Some text,\nthen more.", "x"), (1, "Some text,\nthen more.", "x"), (2, None, "x"), (3, "", "x"), (None, "é" * 10, "x")]
    tokens = encode_documents(spark.createDataFrame(rows, DOCS), default_vocabulary())
    found = decode_documents(tokens, default_vocabulary()).collect()
    key = lambda row: (row[0] or 0, row[1])
    assert sorted([(r.doc_id, r.text) for r in found], key=key) == sorted([(i, t or "") for i, t, _ in rows], key=key)
    both = round_trip_documents(spark.createDataFrame(rows, DOCS), default_vocabulary()).collect()
    assert sorted(map(str, both)) == sorted(map(str, found))
    assert decode_documents(spark.createDataFrame([(1, None)], "doc_id long, token_ids array<int>"), default_vocabulary()).first().text == ""
    assert encode_documents(spark.createDataFrame([], DOCS), default_vocabulary()).count() == 0


def test_border_rules():
    tokens, sections = np.array([3, 9, 10]), np.array([4, 5, 10])
    assert tokens_by_section(tokens, sections, "start").tolist() == [2, 0, 1]
    assert tokens_by_section(tokens, sections, "most").tolist() == [1, 0, 2]
    assert tokens_by_section(np.array([4]), np.array([2, 4]), "most").tolist() == [1, 0]
    with pytest.raises(ValueError):
        tokens_by_section(tokens, sections, "other")


def test_lines_add_up(spark, library):
    texts = {1: "Füße und\n\n\nHände\n", 2: "one line", 3: "\n \n  \n", 4: None, 5: ""}
    rows = line_tokens(spark.createDataFrame([(i, t, "x") for i, t in texts.items()], DOCS), default_vocabulary()).collect()
    for i, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.line)
        assert sum(r.n_tokens for r in own) == len(library.encode(text or "", add_special_tokens=False).ids)
        assert "".join((text or "")[r.start : r.end] for r in own) == (text or "")
        assert len(own) == (text or "").count("\n") + 1
    assert line_tokens(spark.createDataFrame([], DOCS), default_vocabulary()).count() == 0
