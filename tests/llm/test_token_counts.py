"""Token counts equal the library's own, also where a long text is encoded in chunks."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from orderlake.llm.token_counts import count_long, count_tokens

SCHEMA = "doc_id long, text string, n_tokens string, n_bytes string"


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    """Prose-like, periodic and multi-byte texts made up for the test."""
    pick = random.Random(3)
    words = ["the", "Überraschung", "naïve", "token", "counts", "你好", "🦄", "<s>", "=", "\n", "12345"]
    mixed = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 3000))) for _ in range(12)]
    noise = ["".join(pick.choice("ab \né你🦄") for _ in range(2000)) for _ in range(12)]
    return [*mixed, *noise, "a" * 5000, " " * 4000, "aaab" * 900 + "x", "🦄" * 900, " x", "x ", ""]


@pytest.mark.parametrize("chunk, overlap", [(5, 4), (64, 8), (1000, 100)])
def test_chunks_join_to_the_whole_texts_tokens(content, texts, chunk, overlap):
    model = SentencePieceProcessor(model_proto=content)
    for text in texts:
        assert count_long(model, text.encode(), chunk, overlap) == len(model.encode(text)), repr(text[:40])


def test_counts_of_a_table(spark, content, texts):
    model = SentencePieceProcessor(model_proto=content)
    rows = [(i, text, "other", None) for i, text in enumerate([*texts, None])]
    found = count_tokens(spark.createDataFrame(rows + rows[:2], SCHEMA), content, chunk=500, overlap=50).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        text = rows[row.doc_id][1] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(model.encode(text)))
    assert count_tokens(spark.createDataFrame([], SCHEMA), content).collect() == []
