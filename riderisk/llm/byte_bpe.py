"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into words without a regular expression.  Every code point gets a
class, each class is a transition function of a small automaton, and because
composing such functions is associative, the automaton's state before every
character comes from a blocked prefix scan over function numbers.  Each word is
then merged pair by pair once and kept in a cache.  The byte offset of every
token stays beside the ids; decoding uses it to place the tokens' bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riderisk.llm.batches import add_columns, pieces
from riderisk.session import table_path

CACHED_WORDS = 800_000
LONG_WORD = 64  # bytes; longer words are merged one by one and not cached

# Classes of characters.  SINGLE: s, t, m, d, which end a contraction alone;
# DOUBLE: the first letter of 're, 've and 'll.  White space is INNER while more
# of it, or the end of the text, follows; the last before another character is
# GLUE if it is a blank, which joins the next word, and else BREAK.
LETTER, SINGLE, DOUBLE, NUMBER, OTHER, QUOTE, GLUE, BREAK, INNER, RESET = range(10)

# States: what the characters read so far leave open.
START, WORD, DIGITS, SIGNS, BLANK, SPACES, APOSTROPHE, HALF = range(8)

ROW = 16  # entries in a row of the automaton's tables


def _step(state: int, kind: int) -> tuple[int, bool]:
    """The next state, and whether a word starts at this character."""
    if kind == RESET:
        return START, True
    if kind in (LETTER, SINGLE, DOUBLE):
        if state == HALF:
            return START, False
        if state == APOSTROPHE and kind != LETTER:
            return (START if kind == SINGLE else HALF), False
        return WORD, state not in (WORD, BLANK)
    if kind == NUMBER:
        return DIGITS, state not in (DIGITS, BLANK)
    if kind in (OTHER, QUOTE):
        joins = state in (SIGNS, APOSTROPHE, BLANK)
        return (SIGNS if joins or kind == OTHER else APOSTROPHE), not joins
    if kind == INNER:
        return SPACES, state != SPACES
    return (BLANK if kind == GLUE else START), True


@lru_cache(maxsize=1)
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flat tables with rows of ``ROW`` entries; states and functions stand as row offsets.

    They are: whether a word starts, by state and class; each class's function;
    the composition of two functions; the state a function leads to.
    """
    states, kinds = range(8), range(10)
    functions = [tuple(states)]
    number = {functions[0]: 0}

    def numbered(f: tuple[int, ...]) -> int:
        if f not in number:
            number[f] = len(functions)
            functions.append(f)
        return number[f]

    of_kind = np.array([numbered(tuple(_step(s, k)[0] for s in states)) for k in kinds])
    done = 0
    while done < len(functions):  # close the set under composition
        for other in list(functions):
            for f, g in ((functions[done], other), (other, functions[done])):
                numbered(tuple(g[s] for s in f))
        done += 1
    starts, both, leads = np.zeros((8, ROW), bool), np.zeros((done, ROW), np.intp), np.zeros((done, ROW), np.intp)
    starts[:, :10] = [[_step(s, k)[1] for k in kinds] for s in states]
    both[:, :done] = [[number[tuple(g[s] for s in f)] * ROW for g in functions] for f in functions]
    leads[:, :8] = np.array(functions) * ROW
    return starts.ravel(), of_kind, both.ravel(), leads.ravel()


def _states_before(functions: np.ndarray) -> np.ndarray:
    """The automaton's state before each character, by a blocked prefix scan."""
    _, _, both, leads = _automaton()
    n = len(functions)
    if n <= 64:
        states, now = np.empty(n, np.intp), START
        for i, f in enumerate(functions.tolist()):
            states[i] = now
            now = leads[f * ROW + now // ROW]
        return states
    width = min(64, n // 8)
    rows = -(-n // width)
    padded = np.zeros(rows * width, np.intp)
    padded[:n] = functions
    columns = np.ascontiguousarray(padded.reshape(rows, width).T)
    total = np.zeros(rows, np.intp)
    for j in range(width):  # each column gets the composition of those before it
        total, columns[j] = both[total + columns[j]], total
    columns += _states_before(total // ROW) // ROW
    return leads[columns.T.ravel()[:n]]


@lru_cache(maxsize=1)
def _code_points() -> np.ndarray:
    """The class of every Unicode code point, white space as INNER."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (INNER, r"\s+")):
        for run in regex.findall(pattern, every):
            kinds[np.frombuffer(run.encode("utf-32-le"), np.uint32)] = kind
    kinds[ord("'")] = QUOTE
    for letter in "stmd":
        kinds[ord(letter)] = SINGLE
    return kinds


def split_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, as a binary array of UTF-8, and each text's number of words.

    An empty text has one empty word.

    The cuts are those of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    joined = "\0".join(texts) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    kinds = _code_points()[points]
    kinds[ends] = RESET
    after, next_kind = points[1:], kinds[1:]
    here = points[:-1]
    double = (((here == ord("r")) | (here == ord("v"))) & (after == ord("e"))) | ((here == ord("l")) & (after == ord("l")))
    kinds[:-1][double] = DOUBLE
    last = (kinds[:-1] == INNER) & (next_kind != INNER) & (next_kind != RESET)
    kinds[:-1][last] = np.where(here[last] == ord(" "), GLUE, BREAK)
    starts, of_kind, _, _ = _automaton()
    is_cut = starts[_states_before(of_kind[kinds]) + kinds]
    is_cut[ends] = False
    is_cut[0] = False
    is_cut[ends[:-1] + 1] = False
    cuts = np.flatnonzero(is_cut)
    data = np.frombuffer(joined.encode(), np.uint8)
    at = np.arange(len(data)) if len(data) == len(points) else np.flatnonzero((data & 0xC0) != 0x80)
    # The words lie side by side once the mark after each text is gone.
    before = np.searchsorted(cuts, ends)
    text = np.repeat(np.arange(len(ends)), np.diff(before, prepend=0))
    borders = np.insert(at[cuts] - text, before, at[ends] - np.arange(len(ends)))
    offsets = np.concatenate([[0], borders]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(borders), [None, pa.py_buffer(offsets), pa.py_buffer("".join(texts).encode())])
    return words, np.diff(before, prepend=0) + 1


class PairMerger:
    """Merges the bytes of many words at once, one pair of each word in a round."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks, self.none = ranks, max(ranks.values()) + 1
        self.whole = {word: array("I", [rank]).tobytes() for word, rank in ranks.items()} | {b"": b""}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        pairs = {ranks[s[:i]] * self.none + ranks[s[i:]]: rank for s, rank in ranks.items()
                 for i in range(1, len(s)) if s[:i] in ranks and s[i:] in ranks}
        self.keys = np.array(sorted(pairs))
        self.merged = np.array([pairs[k] for k in self.keys.tolist()])
        self.first = self._rank(np.repeat(self.single, 256), np.tile(self.single, 256))  # of any two bytes

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.none + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], self.none)

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """Each word's ids, packed: the pair of lowest rank merges first, the leftmost of equals."""
        packed = list(map(self.whole.get, words))
        short = [i for i, ids in enumerate(packed) if ids is None]
        for i in [i for i in short if len(words[i]) > LONG_WORD]:
            packed[i] = array("I", _merge_long(words[i], self.ranks)).tobytes()
        short = [i for i in short if packed[i] is None]
        merging = [words[i] for i in short]
        done_words, done_parts = [], []
        data = np.frombuffer(b"".join(merging), np.uint8)
        parts = self.single[data]
        word = np.repeat(np.arange(len(short)), np.fromiter(map(len, merging), np.int64, len(merging)))
        rank = np.full(len(parts), self.none)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self.first[data[inside].astype(np.intp) * 256 + data[inside + 1]]
        while len(parts):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            over = lowest == self.none
            if over.any():
                done_words.append(word[over])
                done_parts.append(parts[over])
                word, parts, rank, lowest = (x[~over] for x in (word, parts, rank, lowest))
                if not len(parts):
                    break
            found = np.flatnonzero(rank == lowest)
            at = found[np.diff(word[found], prepend=-1) != 0]
            parts[at] = rank[at]
            stays = np.ones(len(parts), bool)
            stays[at + 1] = False
            word, parts, rank = word[stays], parts[stays], rank[stays]
            at -= np.arange(len(at))
            rank[at] = self.none
            for left in (at[at + 1 < len(word)], at[at > 0] - 1):
                left = left[word[left] == word[left + 1]]
                rank[left] = self._rank(parts[left], parts[left + 1])
        if short:
            word, parts = np.concatenate(done_words), np.concatenate(done_parts)
            order = np.argsort(word, kind="stable")
            ids = parts[order].astype(np.uint32).tobytes()
            ends = (np.cumsum(np.bincount(word, minlength=len(short))) * 4).tolist()
            for i, start, end in zip(short, [0, *ends], ends):
                packed[i] = ids[start:end]
        return packed


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same for one word of any length, with a heap of pairs."""
    n = len(word)
    after = list(range(1, n + 1))  # end of the part that starts here
    before = list(range(-1, n))  # start of the part that ends here
    gone = [False] * n
    heap = [(ranks[word[i:i + 2]], i, i + 2) for i in range(n - 1) if word[i:i + 2] in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, end = heapq.heappop(heap)
        middle = after[i]
        if gone[i] or middle >= end or after[middle] != end:
            continue  # one of the two parts has changed
        gone[middle] = True
        after[i] = end
        if end < n:
            before[end] = i
            if (rank := ranks.get(word[i:after[end]])) is not None:
                heapq.heappush(heap, (rank, i, after[end]))
        if i and (rank := ranks.get(word[before[i]:end])) is not None:
            heapq.heappush(heap, (rank, before[i], end))
    parts, i = [], 0
    while i < n:
        parts.append(ranks[word[i:after[i]]])
        i = after[i]
    return parts


class WordCache:
    """Ids by word, as packed 32-bit integers; emptied when full, so its memory is bounded."""

    def __init__(self, encode: Callable[[list[bytes]], list[bytes]], most: int = CACHED_WORDS):
        self.encode, self.most, self.known = encode, most, {}

    def ids(self, words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and where each text's ids end."""
        coded = words.dictionary_encode()  # so that each different word is looked up once
        distinct, place = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        new = [word for word in distinct if word not in self.known]
        if len(self.known) + len(new) > self.most:
            self.known.clear()
            new = distinct
        self.known.update(zip(new, self.encode(new)))
        found = list(map(self.known.__getitem__, distinct))
        for word in new:
            if len(word) > LONG_WORD:
                del self.known[word]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        starts = np.cumsum(sizes) - sizes
        sizes = sizes[place]
        ends = np.cumsum(sizes)
        source = np.repeat(starts[place] - ends + sizes, sizes)
        source += np.arange(len(source))
        return np.frombuffer(b"".join(found), np.uint32)[source], ends[np.cumsum(counts) - 1]


class Codec:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, ranks: dict[bytes, int]):
        size = max(ranks.values()) + 1
        strings = [b""] * size
        for string, rank in ranks.items():
            strings[rank] = string
        self.cache = WordCache(PairMerger(ranks))
        self.length = np.fromiter(map(len, strings), np.int64, size)
        self.place = np.cumsum(self.length) - self.length
        self.bytes = np.frombuffer(b"".join(strings), np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, each token's byte offset in its text, and the end of each text's ids."""
        ids, ends = self.cache.ids(*split_words(texts))
        until = np.concatenate([[0], np.cumsum(self.length[ids])])
        sizes = np.diff(ends, prepend=0)
        return ids, until[:-1] - np.repeat(until[ends - sizes], sizes), ends

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of one text's tokens, each put at its offset."""
        if not len(ids):
            return b""
        length = self.length[ids]
        source = np.repeat(self.place[ids] - offsets, length)
        source += np.arange(offsets[0], offsets[0] + len(source))
        return self.bytes[source].tobytes()


@lru_cache(maxsize=2)
def load_codec(ranks_file: str) -> Codec:
    """The codec of a rank file: lines of base64 bytes and rank."""
    with open(ranks_file, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return Codec({base64.b64decode(string): int(rank) for string, rank in pairs})


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, text: str = "text", ranks_file: str | None = None) -> DataFrame:
    """Append ``token_ids`` and ``token_offsets`` (bytes into the UTF-8 text).

    A NULL or empty text has no tokens.  Repeated rows are encoded alike; input
    columns with the names of the new ones are replaced.
    """
    path = ranks_file or default_ranks()

    def prepare():
        codec = load_codec(path)

        def encode(texts: list[str]) -> list[pa.Array]:
            ids, offsets, ends = codec.encode(texts)
            borders = pa.array(np.concatenate([[0], ends]).astype(np.int32))
            return [pa.ListArray.from_arrays(borders, pa.array(values.astype(np.int32))) for values in (ids, offsets)]

        return encode

    numbers = T.ArrayType(T.IntegerType())
    return add_columns(docs, text, [T.StructField("token_ids", numbers), T.StructField("token_offsets", numbers)], prepare,
                       finish=lambda: load_codec(path).cache.known.clear())


def _decoded(piece: pa.RecordBatch, codec: Codec) -> Iterator[tuple[np.ndarray, bytes]]:
    ids, offsets = piece.column("token_ids"), piece.column("token_offsets")
    for row in range(piece.num_rows):
        own = [np.zeros(0, np.int32) if not c[row].is_valid else c[row].values.to_numpy(zero_copy_only=False) for c in (ids, offsets)]
        yield own[0], codec.decode(*own)


def decode_documents(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Replace the token columns by ``decoded``, the bytes that they stand for.

    NULL ids decode to no bytes.
    """
    return _decode(encoded, ranks_file, digests=False)


def token_digests(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Replace the token columns by their number and SHA-256 digests.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded bytes.
    """
    return _decode(encoded, ranks_file, digests=True)


def _decode(encoded: DataFrame, ranks_file: str | None, digests: bool) -> DataFrame:
    path = ranks_file or default_ranks()
    new = ([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType())] if digests else [T.StructField("decoded", T.BinaryType())])
    dropped = {"token_ids", "token_offsets", *(f.name for f in new)}
    kept = [f for f in encoded.schema.fields if f.name.lower() not in dropped]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                if digests:
                    rows = [(len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(data).hexdigest())
                            for ids, data in _decoded(piece, codec)]
                    made = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
                else:
                    made = [pa.array([data for _, data in _decoded(piece, codec)], pa.binary())]
                yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + made, names + [f.name for f in new])

    return encoded.select(*names, "token_ids", "token_offsets").mapInArrow(run, T.StructType(kept + new))


def run_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return token_digests(encode_documents(docs).drop("text"))
