"""Token ids against the tokenizer libraries, and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
import tiktoken
import tokenizers

from riderisk.llm import byte_bpe, token_store

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def library():
    with open(byte_bpe.default_ranks(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_encoding_equals_the_library(library):
    rng = random.Random(1)
    alphabet = "'''stmdrevlL xyzé  \n\n\t \u0085\x1c12½!?.́語\U0001F600\0"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(5000)] + ["a" * 3000, " " * 999, ""]
    codec = byte_bpe.load_codec(byte_bpe.default_ranks())
    ids, offsets, ends = codec.encode(texts)
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == library.encode_ordinary(text)
        assert codec.decode(ids[start:end], offsets[start:end]) == text.encode()


def test_a_repeated_word_is_looked_up_once():
    class Counted(dict):
        asked = 0

        def __getitem__(self, word):
            self.asked += 1
            return super().__getitem__(word)

    cache = byte_bpe.WordCache(byte_bpe.load_codec(byte_bpe.default_ranks()).cache.encode)
    cache.known = Counted()
    ids, ends = cache.ids(*byte_bpe.split_words([" the" * 500, "", " the" * 300]))
    assert cache.known.asked == 2  # the word and the empty text's
    assert (len(set(ids.tolist())), ends.tolist()) == (1, [500, 500, 800])


def test_documents_decode_to_their_texts(make_docs, mixed_texts, library):
    encoded = byte_bpe.encode_documents(make_docs(mixed_texts, "token_ids"))
    assert {r["doc_id"]: r["token_ids"] for r in encoded.collect()} == {i: library.encode_ordinary(t or "") for i, t in enumerate(mixed_texts)}
    decoded = byte_bpe.decode_documents(encoded).select("doc_id", "decoded").collect()
    assert {r["doc_id"]: bytes(r["decoded"]) for r in decoded} == {i: (t or "").encode() for i, t in enumerate(mixed_texts)}
    assert byte_bpe.encode_documents(make_docs([])).count() == 0


@pytest.mark.parametrize("size", [1, 63, 700, 40_000, 600_001])
def test_blocks_decode_from_any_place(size):
    ids = np.minimum(np.random.default_rng(2).zipf(1.3, size), 50_000)
    known, counts = np.unique(ids, return_counts=True)
    model = token_store.Model(known, token_store.scaled(counts.astype(float)))
    block = token_store.encode_block(ids, model)
    for start in (0, size // 2, size - 1):
        assert (token_store.decode_block(block, model, start) == ids[start:]).all()
    broken = bytearray(block)
    broken[-1] ^= 1
    for bad in (bytes(broken), block[:-4], b""):
        with pytest.raises(token_store.Damaged):
            token_store.decode_block(bad, model)


def test_token_store_round_trip(spark, make_docs, mixed_texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    token_store.write_token_store(make_docs(mixed_texts), f"{tmp_path}/store", path)
    rows = sorted(token_store.read_token_store(spark, f"{tmp_path}/store").collect(), key=lambda r: r["start"])
    start = 0
    for i, (row, text) in enumerate(zip(rows, mixed_texts, strict=True)):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row["key"], row["start"]) == (i, start)
        assert np.frombuffer(row["token_bytes"], "<u4").tolist() == ids
        start += len(ids)
    token_store.write_token_store(make_docs([]), f"{tmp_path}/empty", path)
    assert token_store.read_token_store(spark, f"{tmp_path}/empty").count() == 0
