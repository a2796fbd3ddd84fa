"""Small made-up document tables for the corpus tools."""

from __future__ import annotations

import random

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a document table from texts; extra columns imitate clashing names."""
    def make(texts, extra: str | None = None):
        rows = [(i, text, "en", f"s{i % 3}", 7) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {extra or 'n_chars'} long")
    return make


@pytest.fixture(scope="session")
def mixed_texts():
    """Made-up texts: odd characters, shared passages, copies, empty and NULL texts, a long one."""
    rng = random.Random(7)
    pool = [" ".join(rng.choices("abcdefghij", k=90)) for _ in range(5)]
    texts = [None, "", " ", "don't 12½  \n\n 語\U0001F600́ we'll''s", "word " * 3000, "x" * 3000]
    for _ in range(60):
        parts = []
        for _ in range(rng.randint(0, 4)):
            words = rng.choice(pool).split()
            start = rng.randint(0, 60)
            parts += words[start:start + rng.randint(5, 60)] + rng.choices("klm", k=rng.randint(0, 9))
        texts.append(" \n".join(parts))
    return texts + texts[-3:]
