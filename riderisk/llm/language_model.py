"""A hidden Markov language model: how likely is a text, given a corpus?

Every word comes from one of a few latent states, which follow each other like a
Markov chain; languages, genres and kinds of junk become states by themselves.
Words are counted over the whole corpus.  The ``FREQUENT`` most frequent ones are
symbols of their own.  All others share a symbol with the words that end alike,
and within that symbol each has its share by its own count, so every word of the
corpus has its own probability while the tables sent to the tasks stay small.

Training is Baum and Welch's: each round, every task adds up the expected counts
over its texts, Spark sums them by symbol, and the next parameters follow.  A
bounded sample only gives the first round a start.  Texts are then scored with
the scaled forward recursion over their whole length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riderisk.llm.batches import pieces
from riderisk.session import new_run_dir, table_path

FREQUENT = 1 << 16  # words with a symbol of their own
ENDINGS = 512  # symbols that the other words share
STATES = 8
ROUNDS = 3  # over all training texts
STRETCH = 128  # tokens trained on at a time
SAMPLE_TEXTS = 3000  # texts of which the start of the training sees one stretch
SAMPLE_ROUNDS = 40
PRIOR = 100.0  # tokens of overall frequencies added to each state's
WIDTH = 2048  # stretches worked on at once

# A-Z become a-z.
_LOWER = bytes(range(256)).lower()
_UPPER_LETTERS, _LOWER_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Parameters:
    """Probabilities of the first state, of a state anywhere, of steps and of symbols.

    ``emit`` has a row for each symbol and a last one of ones, which stands for
    "no token" and changes nothing.
    """

    first: np.ndarray
    anywhere: np.ndarray
    step: np.ndarray
    emit: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """``words`` are the frequent ones in order; symbols after theirs are endings, then the end.

    ``counts`` is the path of a table with every word of the corpus, its symbol
    and its count; ``shared`` has each ending's tokens plus words plus one.
    """

    words: list[bytes]
    word_counts: np.ndarray
    parameters: Parameters
    counts: str
    shared: np.ndarray
    texts: int
    tokens: int
    different: int


def _counted_words(texts: DataFrame) -> DataFrame:
    """Every lower-cased word with its count."""
    lowered = F.translate("text", _UPPER_LETTERS, _LOWER_LETTERS)
    return (texts.select(F.explode(F.split(lowered, r"[\x20\x09-\x0D]+")).alias("word"))
            .where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def _ending(word: Column) -> Column:
    return FREQUENT + F.crc32(F.substring(word.cast("binary"), -2, 2)) % ENDINGS


class Symbols:
    """Turns texts into symbols, and tells which of their words are not frequent."""

    def __init__(self, words: list[bytes]):
        self.number = {word: i for i, word in enumerate(words)}

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes], np.ndarray]:
        """All symbols in order, each text's number of them, the rare words, and where those stand."""
        split = [text.encode().translate(_LOWER).split() for text in texts]
        sizes = np.fromiter(map(len, split), np.int64, len(split)) + 1
        words = [word for own in split for word in (*own, b"")]  # no word is empty: this is the end
        found = np.fromiter(map(self.number.get, words, repeat(-1)), np.int32, len(words))
        found[np.cumsum(sizes) - 1] = FREQUENT + ENDINGS
        places = np.flatnonzero(found < 0)
        rare = [words[i] for i in places.tolist()]
        found[places] = np.fromiter((FREQUENT + zlib.crc32(word[-2:]) % ENDINGS for word in rare), np.int32, len(rare))
        return found, sizes, rare, places


def _as_texts(piece: pa.RecordBatch, column: str) -> list[str]:
    return [text or "" for text in piece.column(column).to_pylist()]


def _encoded(texts: DataFrame, words: list[bytes]) -> DataFrame:
    """Each text as a list of symbols."""
    sent = texts.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols = Symbols(sent.value)
        for batch in batches:
            for piece in pieces(batch, "text"):
                found, sizes, _, _ = symbols(_as_texts(piece, "text"))
                borders = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(borders, pa.array(found))], ["symbols"])

    return texts.select("text").mapInArrow(run, "symbols array<int>")


def stretches(symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts into rows of ``STRETCH`` tokens, filled up with "no token"; which rows start a text?"""
    number = -(-sizes // STRETCH)
    within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    ends = np.repeat(np.cumsum(sizes), number)
    places = (np.repeat(np.cumsum(sizes) - sizes, number) + within * STRETCH)[:, None] + np.arange(STRETCH)
    rows = np.where(places < ends[:, None], symbols[np.minimum(places, len(symbols) - 1)], FREQUENT + ENDINGS + 1)
    return rows, within == 0


class Expected:
    """Expected counts of symbols, steps and first states under given parameters."""

    def __init__(self, parameters: Parameters):
        self.now = parameters
        states = len(parameters.first)
        self.emit = np.zeros((len(parameters.emit), states))
        self.step = np.zeros((states, states))
        self.first = np.zeros(states)
        self.log10 = 0.0

    def add(self, rows: np.ndarray, starts: np.ndarray) -> None:
        """One forward and backward pass over many stretches side by side."""
        now, none = self.now, len(self.emit) - 1
        count, length = rows.shape
        columns = np.ascontiguousarray(rows.T)
        likely = now.emit[columns]  # length, count, states
        forward, scale = np.empty_like(likely), np.empty((length, count, 1))
        state = np.where(starts[:, None], now.first, now.anywhere)
        for t in range(length):
            state = (state @ now.step if t else state) * likely[t]
            scale[t] = state.sum(axis=1, keepdims=True)
            state /= scale[t]
            forward[t] = state
        self.log10 += float(np.log10(scale).sum())
        likely /= scale
        backward = np.ones((count, len(now.first)))
        for t in range(length - 1, 0, -1):
            arriving = likely[t] * backward
            forward[t] *= backward
            self.step += now.step * (forward[t - 1].T @ (arriving * (columns[t] != none)[:, None]))
            backward = arriving @ now.step.T
        forward[0] *= backward
        self.first += forward[0][starts].sum(axis=0)
        flat = columns.ravel()
        for k, share in enumerate(forward.reshape(-1, len(now.first)).T):
            self.emit[:, k] += np.bincount(flat, share, len(self.emit))

    def table(self) -> np.ndarray:
        """All counts, one row for each symbol, then the steps, then the first states."""
        return np.vstack([self.emit, self.step, self.first])


def next_parameters(table: np.ndarray, overall: np.ndarray) -> Parameters:
    """The parameters that expected counts lead to; ``overall`` are the symbols' frequencies."""
    states = table.shape[1]
    emit, step, first = table[:-states - 1], table[-states - 1:-1], table[-1]
    emit = emit[:-1] + PRIOR * overall[:, None]
    anywhere = emit.sum(axis=0)
    return Parameters((first + 1) / (first + 1).sum(), anywhere / anywhere.sum(), (step + 0.1) / (step + 0.1).sum(axis=1, keepdims=True),
                      np.vstack([emit / anywhere, np.ones(states)]))


def _started(rows: np.ndarray, starts: np.ndarray, overall: np.ndarray, states: int) -> Parameters:
    """Train on a sample alone, first with each stretch's words given mostly to one state."""
    rng = np.random.default_rng(0)
    size = len(overall) + 1
    share = rng.dirichlet(np.full(states, 0.2), len(rows))
    emit = np.stack([np.bincount(rows.ravel(), np.repeat(share[:, k], rows.shape[1]), size) for k in range(states)], axis=1)
    parameters = next_parameters(np.vstack([emit, np.eye(states) * 100 + 1, np.ones(states)]), overall)
    for _ in range(SAMPLE_ROUNDS):
        expected = Expected(parameters)
        expected.add(rows, starts)
        parameters = next_parameters(expected.table(), overall)
    return parameters


def _expected_counts(encoded: DataFrame, parameters: Parameters) -> tuple[np.ndarray, float]:
    """Expected counts over all texts, summed by Spark, and the texts' log10 probability in stretches."""
    sent = encoded.sparkSession.sparkContext.broadcast(parameters)
    size, states = parameters.emit.shape
    names = [f"s{k}" for k in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected = Expected(sent.value)
        for batch in batches:
            lists = batch.column(0)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            rows, starts = stretches(flat, np.diff(lists.offsets.to_numpy()))
            for i in range(0, len(rows), WIDTH):
                expected.add(rows[i:i + WIDTH], starts[i:i + WIDTH])
        table = np.vstack([expected.table(), np.full(states, expected.log10 / states)])
        used = np.flatnonzero(table.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(table[used, k]) for k in range(states)]], ["symbol", *names])

    found = (encoded.mapInArrow(run, "symbol long, " + ", ".join(f"{n} double" for n in names))
             .groupBy("symbol").agg(*[F.sum(n).alias(n) for n in names]).toArrow())
    table = np.zeros((size + states + 2, states))
    table[found["symbol"].to_numpy()] = np.stack([found[n].to_numpy() for n in names], axis=1)
    sent.unpersist()
    return table[:-1], float(table[-1].sum())


def fit(docs: DataFrame, text: str = "text", states: int = STATES, rounds: int = ROUNDS) -> LanguageModel:
    """Learn a model from whole texts; a NULL text counts as empty.

    All words are counted and every training round reads all texts.  Repeated rows
    count each time.  Without any text the model knows no word and finds all equally likely.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language_model")
    texts = docs.select(F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    _counted_words(texts).withColumn("symbol", _ending(F.col("word")).cast("int")).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).select("word", "n").toArrow()
    words = [word.encode() for word in top["word"].to_pylist()]
    word_counts = top["n"].to_numpy()
    _encoded(texts, words).write.parquet(f"{folder}/symbols")
    encoded = spark.read.parquet(f"{folder}/symbols")

    ending = counts.groupBy("symbol").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toArrow()
    tokens_by, words_by = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    tokens_by[ending["symbol"].to_numpy() - FREQUENT] = ending["n"].to_numpy()
    words_by[ending["symbol"].to_numpy() - FREQUENT] = ending["words"].to_numpy()
    number, different = encoded.count(), int(words_by.sum())
    total = int(tokens_by.sum()) + number
    # What the frequent words have is no longer their ending's.
    own = np.array([zlib.crc32(word[-2:]) % ENDINGS for word in words], np.int64)
    tokens_by -= np.bincount(own, word_counts, ENDINGS).astype(np.int64)
    words_by -= np.bincount(own, minlength=ENDINGS)

    overall = np.zeros(FREQUENT + ENDINGS + 1)
    overall[:len(words)] = word_counts + 1
    overall[FREQUENT:] = [*(tokens_by + 1), number + 1]
    overall /= overall.sum()
    shown = _sample(encoded)
    parameters = _started(*shown, overall, states)
    for _ in range(rounds if number else 0):
        table, _ = _expected_counts(encoded, parameters)
        parameters = next_parameters(table, overall)
    return LanguageModel(words, word_counts, parameters, f"{folder}/counts", tokens_by + words_by + 1,
                         number, total, different + (number > 0))


def _sample(encoded: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """One stretch of each of up to ``SAMPLE_TEXTS`` texts, at a hashed place, by a hash of the text."""
    order = F.xxhash64("symbols")
    at = F.pmod(order, F.ceil(F.size("symbols") / STRETCH)) * STRETCH
    rows = (encoded.select(order.alias("order"), (at == 0).alias("starts"), F.slice("symbols", (at + 1).cast("int"), F.lit(STRETCH)).alias("own"))
            .orderBy("order", "own").limit(SAMPLE_TEXTS).collect())
    table = np.full((len(rows), STRETCH), FREQUENT + ENDINGS + 1)
    for row, sampled in zip(table, rows):
        row[:len(sampled["own"])] = sampled["own"]
    return table, np.array([row["starts"] for row in rows], bool)


def log10_likelihood(symbols: np.ndarray, sizes: np.ndarray, parameters: Parameters) -> np.ndarray:
    """The exact log10 probability of each text's symbols, by the scaled forward recursion."""
    order = np.argsort(-sizes, kind="stable")
    starts, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
    result = np.zeros(len(sizes))
    state = np.repeat(parameters.first[None], len(sizes), axis=0)
    running = len(sizes)
    for t in range(int(sizes.max(initial=0))):
        while left[running - 1] <= t:
            running -= 1
        state = state[:running] @ parameters.step if t else state
        state = state * parameters.emit[symbols[starts[:running] + t]]
        scale = state.sum(axis=1)
        state /= scale[:, None]
        result[order[:running]] += np.log10(scale)
    return result


def score(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Append ``n_tokens``, ``n_known``, ``base_score`` and ``score``; the text column goes.

    Tokens are the lower-cased words and one end.  ``n_known`` counts those that
    the corpus has, ``base_score`` is the log10 probability by single words'
    counts with one added, ``score`` that of the hidden Markov model.  NULL texts
    count as empty, rows with equal keys are scored apart, and input columns with
    the new names are replaced.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "language_scores")
    new = ["n_tokens", "n_known", "base_score", "score"]
    kept = [c for c in docs.columns if c.lower() not in (text.lower(), *new)]
    sent = spark.sparkContext.broadcast((model.words, model.word_counts, model.parameters))
    base = np.log10(model.tokens + model.different + 1.0)
    end_count = model.texts

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts, parameters = sent.value
        symbols = Symbols(words)
        single = np.zeros(FREQUENT + ENDINGS + 1)
        single[:len(counts)] = np.log10(counts + 1.0) - base
        single[-1] = np.log10(end_count + 1.0) - base
        for batch in batches:
            for piece in pieces(batch, "__text", 4 << 20):
                found, sizes, rare, places = symbols(_as_texts(piece, "__text"))
                ends = np.cumsum(sizes)
                rare_ends = np.searchsorted(places, ends)
                known = sizes - np.diff(rare_ends, prepend=0) - (end_count == 0)
                columns = [pa.array(sizes), pa.array(known), pa.array(np.add.reduceat(single[found], ends - sizes)),
                           pa.array(log10_likelihood(found, sizes, parameters)),
                           pa.ListArray.from_arrays(pa.array(np.concatenate([[0], rare_ends]).astype(np.int32)), pa.array(rare, pa.binary()).cast(pa.string()))]
                yield pa.RecordBatch.from_arrays([*[piece.column(n) for n in names], *columns], [*names, *new, "__rare"])

    # The numbered rows are stored, so that a task that runs again finds the same numbers.
    source = docs.select(*kept, F.monotonically_increasing_id().alias("__row"), docs[text].cast("string").alias("__text"))
    names = [*kept, "__row"]
    made = T._parse_datatype_string("n_tokens long, n_known long, base_score double, score double, __rare array<string>")
    (source.mapInArrow(run, T.StructType([source.schema[n] for n in names] + made.fields)).write.parquet(f"{folder}/scored"))
    scored = spark.read.parquet(f"{folder}/scored")
    shared = spark.createDataFrame([(FREQUENT + i, float(n)) for i, n in enumerate(model.shared.tolist())], "symbol int, size double")
    # No word here is among the frequent ones, so none fills a task.
    word = scored.select("__row", F.explode("__rare").alias("word"))
    counts = spark.read.parquet(model.counts).select("word", "n")
    n = F.coalesce("n", F.lit(0))
    rest = (word.join(counts, "word", "left").withColumn("symbol", _ending(F.col("word")).cast("int")).join(F.broadcast(shared), "symbol")
            .groupBy("__row").agg(F.count("n").alias("more_known"), F.sum(F.log10(n + 1) - float(base)).alias("more_base"),
                                  F.sum(F.log10((n + 1) / F.col("size"))).alias("more")))
    nothing = F.lit(0)
    return (scored.drop("__rare").join(rest, "__row", "left")
            .select(*kept, "n_tokens", (F.col("n_known") + F.coalesce("more_known", nothing)).alias("n_known"),
                    (F.col("base_score") + F.coalesce("more_base", nothing)).alias("base_score"),
                    (F.col("score") + F.coalesce("more", nothing)).alias("score")))


def held_out(key: Column) -> Column:
    """True for the seventh of the keys that no model learns from."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def run_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by a model of those outside the held-out seventh."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    model = fit(docs.where(~held_out(F.col("doc_id"))))
    return (score(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                                      F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
