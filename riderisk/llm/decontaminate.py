"""Find and remove benchmark passages in training documents with an FM-index.

Every batch of documents is a shard with an index of its own.  A phrase is a run
of ten words of a benchmark item.  Words that no phrase has cannot lie in an
occurrence, so the index holds only stretches of words that phrases do have.  All
phrases are searched backwards at once through the ranks of a wavelet matrix over
the Burrows-Wheeler transform, their places are found by walking to the next
sampled suffix, and overlapping occurrences merge into spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riderisk.llm.batches import add_columns
from riderisk.llm.warc import open_folder
from riderisk.llm.words import FOLDED_WORD, folded_words, merge_spans, without_spans
from riderisk.session import new_run_dir, table_path

PHRASE_WORDS = 10
SHARD_BYTES = 32 << 20
ITEMS_AT_ONCE = 20_000
SAMPLE_EVERY = 8


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.concatenate([packed, np.zeros(8 + -len(packed) % 8, np.uint8)]).view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)
        self.ones = int(bits.sum())

    def rank(self, at: np.ndarray) -> np.ndarray:
        word = at >> 6
        mask = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)


class WaveletMatrix:
    """Counts any symbol before any place, one bit of the symbols at a level."""

    def __init__(self, symbols: np.ndarray, most: int):
        self.levels = []
        for shift in range(max(1, most.bit_length()) - 1, -1, -1):
            bits = (symbols >> shift & 1).astype(bool)
            self.levels.append((shift, Bits(bits), len(bits) - int(bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        start = np.zeros_like(at)
        for shift, bits, zeros in self.levels:
            one = (symbol >> shift & 1).astype(bool)
            first, last = bits.rank(start), bits.rank(at)
            start, at = np.where(one, zeros + first, start - first), np.where(one, zeros + last, at - last)
        return at - start


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffixes in order, by doubling the compared length; every 0 ends its suffix."""
    ends = np.flatnonzero(symbols == 0)
    rank = symbols + len(ends)
    rank[ends] = np.arange(len(ends))
    step, n = 1, len(symbols)
    while True:
        after = np.zeros(n, np.int64)
        after[:n - step] = rank[step:] + 1
        after[ends] = 0
        keys = rank * np.int64(n + len(ends) + int(symbols.max()) + 2) + after
        order = np.argsort(keys, kind="stable")
        new = np.empty(n, np.int64)
        new[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
        if new[order[-1]] == n - 1 or step >= n:
            return order
        rank, step = new, min(2 * step, n)


class FmIndex:
    """Searches a text of positive symbols in which stretches end with 0."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.last[order == 0] = 0
        most = int(symbols.max())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=most + 1))])
        self.ranks = WaveletMatrix(self.last, most)
        begins = np.concatenate([[True], symbols[:-1] == 0])
        sampled = (order % SAMPLE_EVERY == 0) | begins[order]
        self.sampled, self.places = Bits(sampled), order[sampled]
        self.is_sampled = sampled

    def find(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: the phrase's number and its place in the text.

        A phrase's symbols stand at the end of its row.  Symbols that the text
        lacks are allowed.
        """
        most = len(self.smaller) - 2
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.smaller[-1])
        alive = np.arange(len(phrases))
        for back in range(1, phrases.shape[1] + 1):
            column = phrases[alive, -back]
            going = lengths[alive] >= back
            fits = ~going | (column <= most)
            alive, column, going = alive[fits], column[fits], going[fits]
            now, symbol = alive[going], column[going]
            low[now] = self.smaller[symbol] + self.ranks.rank(symbol, low[now])
            high[now] = self.smaller[symbol] + self.ranks.rank(symbol, high[now])
            alive = alive[low[alive] < high[alive]]
        sizes = (high - low)[alive]
        row = np.repeat(low[alive] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        place, walked = np.zeros(len(row), np.int64), 0
        left = np.arange(len(row))
        while len(left):
            here = self.is_sampled[row[left]]
            there = left[here]
            place[there] = self.places[self.sampled.rank(row[there])] + walked
            left = left[~here]
            symbol = self.last[row[left]]
            row[left] = self.smaller[symbol] + self.ranks.rank(symbol, row[left])
            walked += 1
        return np.repeat(alive, sizes), place


class Phrases:
    """The distinct phrases of some benchmark items, as numbers of their words."""

    def __init__(self, items: list[tuple[str, str]]):
        self.numbers: dict[bytes, int] = {}
        rows: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in folded_words(text)]
            for start in range(max(1, len(words) - PHRASE_WORDS + 1) if words else 0):
                rows.setdefault(tuple(words[start:start + PHRASE_WORDS]), set()).add(item)
        self.items = list(rows.values())
        self.lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        self.symbols = np.array([(0,) * (PHRASE_WORDS - len(r)) + r for r in rows], np.int64).reshape(len(rows), PHRASE_WORDS)

    def occurrences(self, texts: list[str], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and place, counted in words over all texts; also fills ``sizes``."""
        none = np.zeros(1, np.int32)
        parts = []
        for i, text in enumerate(texts):
            words = folded_words(text)
            sizes[i] = len(words)
            parts += [np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words)), none]
        if not len(self.lengths) or not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        symbols = np.concatenate(parts)
        edges = np.diff((symbols > 0).astype(np.int8), prepend=0)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        long_enough = ends - starts >= self.lengths.min()
        starts, ends = starts[long_enough], ends[long_enough]
        if not len(starts):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = ends - starts + 1  # with the 0 that ends a stretch
        offset = np.cumsum(lengths) - lengths
        kept = symbols[np.repeat(starts - offset, lengths) + np.arange(lengths.sum())].astype(np.int64)
        phrase, place = FmIndex(kept).find(self.symbols, self.lengths)
        stretch = np.searchsorted(offset, place, side="right") - 1
        return phrase, place - offset[stretch] + starts[stretch]


Found = list[tuple[int, list[tuple[int, int]], list[str]]]


def _search(texts: list[str], phrase_sets: Iterator[Phrases]) -> Found:
    """For each text its number of words, merged spans of hit words, and the items found."""
    sizes = np.zeros(len(texts), np.int64)
    spans, items = [[] for _ in texts], [set() for _ in texts]
    for phrases in phrase_sets:
        phrase, place = phrases.occurrences(texts, sizes)
        ends = np.cumsum(sizes + 1)
        text = np.searchsorted(ends, place, side="right")
        place = place - (ends - sizes - 1)[text]
        order = np.lexsort((place, text))
        for t, p, start in zip(text[order].tolist(), phrase[order].tolist(), place[order].tolist()):
            items[t] |= phrases.items[p]
            spans[t].append({"start": start, "end": start + int(phrases.lengths[p])})
    merged = map(merge_spans, spans)
    return [(int(n), s, sorted(i)) for n, s, i in zip(sizes, merged, items)]


SPANS = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def _searcher(benchmark: DataFrame, item: str, item_text: str, columns: Callable[[list[str], Found], list[pa.Array]]) -> Callable:
    """What ``add_columns`` prepares in each task: search texts and make columns of what is found.

    The items are stored once and read by every task a block at a time.
    """
    stored = new_run_dir(benchmark.sparkSession, "benchmark-items")
    benchmark.select(F.coalesce(benchmark[item].cast("string"), F.lit("")).alias("item"),
                     F.coalesce(benchmark[item_text].cast("string"), F.lit("")).alias("text")).distinct().write.parquet(stored)

    def prepare():
        system, place = open_folder(stored)
        source = ds.dataset(place, filesystem=system, format="parquet", schema=pa.schema([("item", pa.string()), ("text", pa.string())]))
        kept: list[Phrases] = []

        def blocks() -> Iterator[Phrases]:
            if source.count_rows() > ITEMS_AT_ONCE:
                for batch in source.to_batches(batch_size=ITEMS_AT_ONCE):
                    yield Phrases(list(zip(*batch.to_pydict().values())))
                return
            if not kept:
                kept.append(Phrases(list(zip(*source.to_table().to_pydict().values()))))
            yield kept[0]

        return lambda texts: columns(texts, _search(texts, blocks()))

    return prepare


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                            item_text: str = "text") -> DataFrame:
    """Append ``n_words``, ``hit_spans`` and ``hit_items`` to documents.

    A span counts words from 0 and excludes its end; ``hit_items`` are the keys,
    as text and sorted, of the items with a phrase in the document.  An item of
    fewer than ten words is one phrase; one without words has none, and neither
    has a NULL text.  Items with equal keys count as one, a NULL key as ``""``.
    """
    def columns(texts: list[str], found: Found) -> list[pa.Array]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array([n for n, _, _ in found], pa.int64()),
                pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans, _ in found], kind),
                pa.array([items for _, _, items in found], pa.list_(pa.string()))]

    fields = [T.StructField("n_words", T.LongType()), T.StructField("hit_spans", SPANS),
              T.StructField("hit_items", T.ArrayType(T.StringType()))]
    return add_columns(docs, text, fields, _searcher(benchmark, item, item_text, columns), SHARD_BYTES)


def remove_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """Cut every benchmark passage out of the texts; no document is dropped.

    Only the text changes.  Passages are found and cut in one pass, so that a task
    needs one Python worker: a second one would stay and hold memory afterwards.
    """
    def columns(texts: list[str], found: Found) -> list[pa.Array]:
        return [pa.array([without_spans(t, spans, FOLDED_WORD) if spans else None for t, (_, spans, _) in zip(texts, found)], pa.string())]

    cut = add_columns(docs, text, [T.StructField("__cut", T.StringType())], _searcher(benchmark, "item_id", "text", columns), SHARD_BYTES)
    return cut.withColumn(text, F.coalesce("__cut", text)).select(*docs.columns)


def run_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))
