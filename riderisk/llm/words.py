"""Words of a text, their hashes, and texts with some of their words cut out."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riderisk.llm.batches import pieces

# Folded words are digits, letters and everything beyond ASCII; A-Z become a-z.
_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
FOLDED_WORD = regex.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
PLAIN_WORD = regex.compile(r"[^\x20\x09-\x0D]+")
# Thai, Lao, Tibetan, Burmese, Khmer, Tai and Javanese letters, then Chinese and Japanese ones.
_UNSPACED = re.compile("[\u0E01-\u0E3A\u0E40-\u0E4E\u0E81-\u0ECD\u0EDC-\u0EDF\u0F00-\u0FFF\u1000-\u109F\u1780-\u17D3\u1950-\u19DF\u1A20-\u1AAF"
                       "\uA980-\uA9DF\uAA60-\uAA7F\u3005-\u3007\u3041-\u312F\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F"
                       "\U0001B000-\U0001B16F\U00020000-\U0003FFFF]")

_ODD = np.uint64(0x9E3779B97F4A7C15)  # a multiplier that has an inverse modulo 2**64
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def folded_words(text: str) -> list[bytes]:
    return text.encode().translate(_FOLDED).split()


def folded_units(text: str) -> list[bytes]:
    """As ``folded_words``, but each character of a script written without spaces is a word."""
    return folded_words(text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text))


def plain_words(text: str) -> list[bytes]:
    """Words between ASCII white space, unchanged."""
    return text.encode().split()


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Sequences:
    """Hashes of any run of words, from sums over all words before a place."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.cumprod(np.full(n, _ODD)))])
        self.back = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, _INVERSE)]))

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start])

    def every(self, length: int) -> np.ndarray:
        """Hashes of the runs of ``length`` words that start at each word."""
        return mixed((self.sums[length:] - self.sums[:len(self.sums) - length]) * self.back[:len(self.sums) - length])


def merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    """Sort spans and join those that meet or overlap."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def without_spans(text: str, spans: list[tuple[int, int]], word: regex.Pattern) -> str:
    """Cut merged spans of words out of a text, with what stands between those words."""
    places = [m.span() for m in word.finditer(text)]
    parts, last = [], 0
    for start, end in spans:
        parts.append(text[last:places[start][0]])
        last = places[end - 1][1]
    return "".join(parts) + text[last:]


def cut_words(frame: DataFrame, text: str, spans: str, word: regex.Pattern) -> DataFrame:
    """Cut spans of words out of the texts, with what stands between those words.

    ``spans`` names an array of ``struct<start, end>`` in words, in any order; it
    is replaced by ``n_removed``, the number of words cut.  A text without spans
    stays as it is, NULL included.
    """
    kept = [f for f in frame.schema.fields if f.name not in (spans, "n_removed")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                texts, removed = piece.column(text).to_pylist(), []
                for row, own in enumerate(piece.column(spans).to_pylist()):
                    merged = merge_spans(own or [])
                    removed.append(sum(end - start for start, end in merged))
                    if merged:
                        texts[row] = without_spans(texts[row], merged, word)
                columns = [pa.array(texts, pa.string()) if n == text else piece.column(n) for n in names]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.int64())], [*names, "n_removed"])

    return frame.select(*names, spans).mapInArrow(run, T.StructType([*kept, T.StructField("n_removed", T.LongType())]))
