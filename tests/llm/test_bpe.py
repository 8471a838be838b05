"""Chunked encoding gives the tokenizer's own ids."""

from __future__ import annotations

import random

from salescope.llm.bpe import ChunkEncoder, encode_documents, pieces, word_bpe_path


def made_up_texts():
    rng = random.Random(3)
    parts = ["don't", "café", "café", "<|endoftext|>", " ", "...", "12345", "ΣΣ", "\U0001f600", "I'LL", "́", "a" * 50]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "\n", "", "  ", "\t"]) for _ in range(n)) for n in [1, 5, 900, 5000]]
    return ["", None, " ", "x" * 30_000, *texts, texts[-1] + "end"]


def test_ids_equal_whole_text_encoding(spark):
    encoder = ChunkEncoder(word_bpe_path())
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, token_ids string")
    got = {r.doc_id: r for r in encode_documents(docs, word_bpe_path()).collect()}
    for i, text in enumerate(texts):
        assert "".join(pieces(text or "")) == (text or "")
        ids = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded == encoder.tokenizer.decode(ids, skip_special_tokens=False)
    assert encode_documents(docs.limit(0), word_bpe_path()).count() == 0


def test_words_are_looked_up_once_for_many_texts():
    """Also letters that the tokenizer takes apart, as a dotted capital I."""
    encoder = ChunkEncoder(word_bpe_path())
    looked_up = []

    class Words(dict):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    encoder.words = Words(encoder.words)
    texts = [f"tea İstanbul Ünïcode straße n{i % 3} " * 40 for i in range(50)]
    assert [x.tolist() for x in encoder.encode(texts)] == [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert len(looked_up) < 20
