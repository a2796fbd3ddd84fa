"""A compact store for token ids, written and read in parallel.

A store is a folder with two Parquet tables.  ``frequencies`` is the static model
shared by all blocks: how often each id occurs in 2**20 tokens.  ``blocks`` has a
row for every few hundred thousand tokens, made of whole documents in order: the
documents' keys and lengths, and the ids coded by a range asymmetric numeral
system.  Within a block many coders work side by side, so that one array
operation codes a token of each.  Every block can be decoded alone and from any
of its checkpoints, and carries checksums of its bytes and of its ids.

Parquet is the container because Spark then commits each task's blocks at once
and a lost task leaves nothing half written.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riderisk.llm.batches import add_columns
from riderisk.llm.byte_bpe import PairMerger, WordCache, split_words
from riderisk.session import new_run_dir, table_path

SCALE = 20  # frequencies add up to 2**SCALE
LOWEST = np.uint64(1 << 31)  # a coder's state stays at or above this
LANES = 1024
BLOCK_TOKENS = 1 << 19
CHECKPOINT_STEPS = 256
HEADER = struct.Struct("<4sIIIIII")  # mark, ids, lanes, checkpoints, words, checksums of ids and of the rest
MARK = b"RANS"


class Damaged(ValueError):
    """A block fails one of its checks."""


class Model:
    """Frequencies of ids, scaled so that every id that occurs can be coded."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray):
        self.frequency = np.zeros(int(ids.max()) + 1, np.uint64)
        self.frequency[ids] = frequencies
        self.below = np.cumsum(self.frequency) - self.frequency
        self.id_at = np.repeat(np.arange(len(self.frequency), dtype=np.uint32), self.frequency.astype(np.int64))


def scaled(counts: np.ndarray) -> np.ndarray:
    """Scale positive counts to integers of at least 1 that add up to 2**SCALE."""
    size = 1 << SCALE
    if len(counts) > size // 2:
        raise ValueError(f"{len(counts)} different ids do not fit a model of {size} tokens")
    spare = size - len(counts)
    share = counts * (spare / counts.sum())
    result = 1 + np.floor(share).astype(np.int64)
    left = size - int(result.sum())
    result[np.argsort(-(share % 1), kind="stable")[:left]] += 1
    return result


def encode_block(ids: np.ndarray, model: Model) -> bytes:
    """Code ids from the last to the first, so that decoding yields them in order."""
    lanes = max(1, min(LANES, len(ids) // 64))
    steps = -(-len(ids) // lanes)
    padded = np.full(steps * lanes, model.id_at[0], np.int64)
    padded[:len(ids)] = ids
    padded = padded.reshape(steps, lanes)
    state = np.full(lanes, LOWEST)
    words, checkpoints = [], []
    room = np.uint64(63 - SCALE)
    for step in range(steps - 1, -1, -1):
        frequency, below = model.frequency[padded[step]], model.below[padded[step]]
        full = state >= frequency << room
        words.append(state[full].astype(np.uint32))
        state = np.where(full, state >> np.uint64(32), state)
        whole = state // frequency
        state = (whole << np.uint64(SCALE)) + (state - whole * frequency) + below
        if step % CHECKPOINT_STEPS == 0:
            checkpoints.append(state)
    words.reverse()
    places = np.cumsum([0, *map(len, words)])[:-1][::CHECKPOINT_STEPS] if steps else np.zeros(0)
    body = b"".join([places.astype("<u4").tobytes(), *[c.astype("<u8").tobytes() for c in reversed(checkpoints)],
                     *[w.astype("<u4").tobytes() for w in words]])
    return HEADER.pack(MARK, len(ids), lanes, len(checkpoints), sum(map(len, words)),
                       zlib.crc32(ids.astype("<u4").tobytes()), zlib.crc32(body)) + body


def decode_block(block: bytes, model: Model, start: int = 0) -> np.ndarray:
    """The ids of a block from ``start`` on, decoded from the checkpoint before it."""
    if len(block) < HEADER.size:
        raise Damaged("a block is cut short")
    mark, size, lanes, checkpoints, n_words, ids_sum, body_sum = HEADER.unpack_from(block)
    body = memoryview(block)[HEADER.size:]
    if mark != MARK or len(body) != 4 * checkpoints + 8 * lanes * checkpoints + 4 * n_words or zlib.crc32(body) != body_sum:
        raise Damaged("a block's bytes fail their checksum")
    if not size:
        return np.zeros(0, np.uint32)
    places = np.frombuffer(body, "<u4", checkpoints)
    states = np.frombuffer(body, "<u8", checkpoints * lanes, 4 * checkpoints).reshape(checkpoints, lanes)
    words = np.frombuffer(body, "<u4", n_words, (4 + 8 * lanes) * checkpoints).astype(np.uint64)
    first = start // lanes // CHECKPOINT_STEPS
    state, at = states[first].astype(np.uint64), int(places[first])
    steps = -(-size // lanes)
    ids = np.empty((steps - first * CHECKPOINT_STEPS, lanes), np.uint32)
    mask = np.uint64((1 << SCALE) - 1)
    for row in ids:
        slot = state & mask
        row[:] = found = model.id_at[slot]
        state = model.frequency[found] * (state >> np.uint64(SCALE)) + slot - model.below[found]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << np.uint64(32)) | words[at:at + len(low)]
        at += len(low)
    begin = first * CHECKPOINT_STEPS * lanes
    ids = ids.ravel()[:size - begin]
    if first == 0 and zlib.crc32(ids.astype("<u4").tobytes()) != ids_sum:
        raise Damaged("a block's ids fail their checksum")
    return ids[start - begin:]


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordCache:
    """Ids of words by the vocabulary of a byte-level BPE in the tokenizer library's format.

    Its ids are in the order of its merges.  The vocabulary writes each byte as a
    printable character: its own if it has one, else the next free one from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary = tokenizers.Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=False)
    return WordCache(PairMerger({bytes(map(byte.__getitem__, token)): number for token, number in vocabulary.items()
                                 if all(c in byte for c in token)}))


def tokenize(docs: DataFrame, text: str, tokenizer_file: str, end_id: int, integer: str = "<u4") -> DataFrame:
    """Append ``token_bytes``: a text's ids and ``end_id`` as little-endian unsigned integers.

    The ids are those that the tokenizer library gives, without special tokens.
    """
    end = np.array([end_id], integer).tobytes()
    width = len(end)

    def prepare():
        cache = word_ids(tokenizer_file)

        def work(texts: list[str]) -> list[pa.Array]:
            ids, ends = cache.ids(*split_words(texts))
            data = ids.astype(integer).tobytes()
            return [pa.array([data[width * a:width * b] + end for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())], pa.binary())]

        return work

    return add_columns(docs, text, [T.StructField("token_bytes", T.BinaryType())], prepare)


def _count_ids(rows: DataFrame, integer: str) -> DataFrame:
    """How often each id occurs in a column of packed ids."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for row in batch.column(0):
                counts = np.bincount(np.frombuffer(row.as_buffer(), integer))
                if len(counts) > len(total):
                    total, counts = counts, total
                total[:len(counts)] += counts
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return rows.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_store(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 0) -> None:
    """Write every document's ids, in ascending order of the key, to a new folder.

    A NULL or empty text has only the end id.  NULL keys come first, and rows
    with equal keys stay side by side.
    """
    spark = docs.sparkSession
    staged = new_run_dir(spark, "token-ids")
    small = tokenizers.Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16
    integer = "<u2" if small else "<u4"
    # Under the name of the ids the text is replaced by them and doesn't come back from Python.
    texts = docs.select(docs[key].cast("bigint").alias("key"), docs[text].alias("token_bytes"))
    tokens = tokenize(texts, "token_bytes", tokenizer_file, end_id, integer)
    tokens.select("key", F.col("token_bytes").alias("ids")).write.parquet(staged)
    ids = spark.read.parquet(staged)
    counts = _count_ids(ids.select("ids"), integer).orderBy("id").toPandas()  # a row for each id of the vocabulary at most
    if counts.empty:
        counts.loc[0] = [end_id, 1]
    frequencies = scaled(counts["n"].to_numpy(float))
    spark.createDataFrame(list(zip(counts["id"].tolist(), frequencies.tolist())), "id long, frequency long").coalesce(1).write.parquet(f"{folder}/frequencies")
    known = counts["id"].to_numpy(np.int64), frequencies

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, shard, number, start = Model(*known), TaskContext.get().partitionId(), 0, 0
        keys, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            lengths = [len(t) for t in texts]
            coded = encode_block(np.concatenate(texts), model)
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([number], pa.int32()), pa.array([start]), pa.array([size]),
                 pa.array([keys], pa.list_(pa.int64())), pa.array([lengths], pa.list_(pa.int32())), pa.array([coded], pa.binary())],
                ["shard", "block", "start", "n_tokens", "keys", "lengths", "coded"])

        for batch in batches:
            for row in range(batch.num_rows):
                keys.append(batch.column(0)[row].as_py())
                texts.append(np.frombuffer(batch.column(1)[row].as_buffer(), integer).astype(np.int64))
                size += len(texts[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    keys, texts, size, number, start = [], [], 0, number + 1, start + size
        if keys:
            yield block()

    (ids.repartitionByRange(F.col("key")).sortWithinPartitions("key").mapInArrow(
        encode, "shard int, block int, start long, n_tokens long, keys array<bigint>, lengths array<int>, coded binary")
        .write.parquet(f"{folder}/blocks"))


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``key``, ``start`` (tokens of all documents before it) and ``token_bytes``."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    model = spark.read.parquet(f"{folder}/frequencies").toPandas()
    known = model["id"].to_numpy(np.int64), model["frequency"].to_numpy(np.int64)
    # One row for each task that wrote blocks.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Model(*known)
        for batch in batches:
            for row in batch.to_pylist():
                data = decode_block(row["coded"], coder).astype("<u4").tobytes()
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array(starts + row["start"], pa.int64()),
                     pa.array([data[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist())], pa.binary())],
                    ["key", "start", "token_bytes"])

    return (blocks.join(shards, "shard").select("keys", "lengths", "coded", (F.col("start") + F.col("before")).alias("start"))
            .mapInArrow(decode, "key long, start long, token_bytes binary"))


def run_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ids of every document and return what the store then holds of each."""
    folder = new_run_dir(spark, "token-store")
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    write_token_store(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_store(spark, folder).select(
        F.col("key").alias("doc_id"), "start", (F.length("token_bytes") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_bytes").alias("ids_crc32"))
