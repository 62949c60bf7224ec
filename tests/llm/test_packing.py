import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidemark.llm.packing import WordEncoder, pack, packed, packing_plan, token_pieces


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_plan_uses_every_piece_and_fills_exact_complements():
    rng = random.Random(7)
    for _ in range(30):
        counts = {rng.randint(1, 64): rng.randint(1, 50) for _ in range(20)}
        plan = packing_plan(counts, 64)
        used = {}
        for times, mix in plan:
            assert sum(s * n for s, n in mix.items()) <= 64
            for s, n in mix.items():
                used[s] = used.get(s, 0) + times * n
        assert used == counts
    assert sum(t for t, _ in packing_plan({40: 3, 24: 3, 30: 2, 20: 2, 14: 2}, 64)) == 5
    assert packing_plan({}, 64) == []


def test_ids_match_the_tokenizer_and_sequences_have_no_gaps(odd_docs, tokenizer_json):
    tricky = [(10, "It's <|endoftext|> naïve, ISN'T it?!&&& 3.14 «Ä», é x²! 日本語"), (11, "a b c don't.\u001cEND"), (12, "İstanbul ΟΔΟΣ, ΟΔΟΣ")]
    docs = odd_docs.select("doc_id", "text").union(odd_docs.sparkSession.createDataFrame(tricky, "doc_id long, text string"))
    rows = pack(token_pieces(docs, tokenizer_json, 100, with_ids=True), 100).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in [*tricky, (6, docs.where("doc_id = 6").first()["text"]), (2, "")]:
        pieces = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        assert all(r["ids_crc32"] == zlib.crc32(r["ids"]) for r in pieces)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 100


def test_no_documents(no_docs, tokenizer_json):
    assert pack(token_pieces(no_docs, tokenizer_json)).count() == 0


def test_ids_of_every_letter_before_a_mark(tokenizer_json):
    encoder = WordEncoder(tokenizer_json)
    texts = [chr(c) + mark for c in range(0x110000) if chr(c).isalnum() for mark in (",", ").")]
    for at in range(0, len(texts), 20_000):
        part = texts[at : at + 20_000]
        words = [encoder.words(t) for t in part]
        encoder.learn(words)
        plain = encoder.tokenizer.encode_batch_fast(part, add_special_tokens=False)
        assert [t for t, w, e in zip(part, words, plain, strict=True) if encoder.ids(w) != packed(e.ids)] == []
