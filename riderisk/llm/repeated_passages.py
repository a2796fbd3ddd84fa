"""Find passages that occur more than once in a corpus, and cut them out.

Seed: of the short word sequences in every window of 35 words, the one with the
smallest hash is its anchor, so equal windows have equal anchors.  Windows side by
side with one anchor form a stretch; stretches meet on anchors that occur more
than once.  Extend: a stretch that occurs elsewhere as a whole is repeated from
end to end.  Where neighbours of an anchor differ, each stretch is followed from
the anchor to both sides, window by window, as far as another stretch agrees.
Overlapping repeats merge, which leaves the maximal ones.

Stretches are counted, never paired, so the work does not grow with the square of
the number of copies.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm.batches import pieces
from riderisk.llm.key_filter import broadcast_filter, may_hold
from riderisk.llm.words import PLAIN_WORD, Sequences, cut_words, plain_words, word_hashes
from riderisk.session import new_run_dir, table_path

WINDOW = 35
ANCHOR = 12


def _leftmost_smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` values in a row stands."""
    places, size = np.arange(len(values)), 1
    best = values
    while size < width:
        step = min(size, width - size)
        right = best[step:]
        smaller = right < best[:-step]
        places = np.where(smaller, places[step:], places[:-step])
        best = np.where(smaller, right, best[:-step])
        size += step
    return places


class Stretches:
    """The stretches of some texts: place, number of windows, anchor, hash, and the windows' hashes."""

    def __init__(self, texts: list[str | None]):
        words = [plain_words(text or "") for text in texts]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        runs = Sequences(word_hashes([w for own in words for w in own]))
        counts = np.maximum(sizes - WINDOW + 1, 0)
        text = np.repeat(np.arange(len(words)), counts)
        window = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = window + (ends - sizes)[text]
        if not len(start):
            self.text = self.start = self.size = np.zeros(0, np.int64)
            self.anchor = self.whole = self.windows = np.zeros(0, np.uint64)
            self.first = self.size
            return
        grams = runs.every(ANCHOR)
        seed = _leftmost_smallest(grams, WINDOW - ANCHOR + 1)[start]
        self.first = np.flatnonzero(np.diff(seed, prepend=-1))
        self.size = np.diff(self.first, append=len(seed))
        self.text, self.start = text[self.first], window[self.first]
        self.anchor = grams[seed[self.first]]
        self.whole = runs.between(start[self.first], start[self.first] + self.size + WINDOW - 1)
        self.windows = runs.every(WINDOW)[start]

    def window_hashes(self, chosen: np.ndarray) -> pa.Array:
        """The hashes of all windows in each stretch, NULL for those not chosen."""
        ends = pa.array(np.append(self.first, len(self.windows)), pa.int32())
        return pa.ListArray.from_arrays(ends, pa.array(self.windows.view(np.int64)), mask=pa.array(~chosen))


def _from_texts(docs: DataFrame, schema: str, rows: Callable[[Stretches, pa.RecordBatch], list]) -> DataFrame:
    names = [c.split()[0] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield pa.RecordBatch.from_arrays(rows(Stretches(piece.column("text").to_pylist()), piece), names)

    return docs.mapInArrow(run, schema)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Spans of words whose every window of 35 occurs more than once.

    Takes ``id, version, text`` and returns ``id, version, start, end``; spans may
    overlap.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "repeated-passages")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    seeds = _from_texts(docs.select("text"), "anchor bigint, whole bigint",
                        lambda s, _: [pa.array(s.anchor.view(np.int64)), pa.array(s.whole.view(np.int64))])
    anchors = stored(seeds.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("whole") < F.max("whole")).alias("differs"))
                     .where("n > 1").select("anchor", "differs"), "anchors")
    repeated = broadcast_filter(anchors, F.col("anchor"))
    # Only where an anchor has different neighbours is there anything to follow.
    differing = broadcast_filter(anchors.where("differs"), F.col("anchor"))

    def matched(found: Stretches, piece: pa.RecordBatch) -> list:
        chosen = pa.array(np.flatnonzero(may_hold(repeated.value, found.anchor)))
        owner = pa.array(found.text).take(chosen)
        return [piece.column("id").take(owner), piece.column("version").take(owner),
                *(pa.array(own.view(np.int64)).take(chosen) for own in (found.start, found.size, found.whole)),
                found.window_hashes(may_hold(differing.value, found.anchor)).take(chosen)]

    # The words of a stretch or a window settle its anchor, so equal hashes are enough to meet on.
    stretches = stored(_from_texts(docs, "id bigint, version bigint, start bigint, size bigint, whole bigint, windows array<bigint>", matched), "stretches")
    # Stretches that occur as a whole somewhere else.  What is joined is stored first, so that Spark can split frequent keys.
    wholes = stored(stretches.groupBy("whole").agg(F.count("*").alias("n")).where("n > 1").select("whole"), "wholes")
    complete = stretches.select("id", "version", "start", "size", "whole").join(wholes, "whole", "left_semi")
    # Windows that stretches of different extent share; those in a stretch that occurs once are left to decide.
    kinds = stretches.where("windows IS NOT NULL").groupBy("whole").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "version", "start", "windows")).alias("one"))
    windows = stored(kinds.select("n", "one.*"), "kinds").select("n", "id", "version", "start", F.posexplode("windows").alias("i", "window"))
    shared = stored(windows.groupBy("window").agg(F.count("*").alias("kinds")).where("kinds > 1").select("window"), "windows")
    partial = (windows.where("n = 1").join(shared, "window", "left_semi")
               .select("id", "version", (F.col("start") + F.col("i")).alias("start"), F.lit(1).cast("bigint").alias("size")))
    return (complete.select("id", "version", "start", "size").unionByName(partial)
            .select("id", "version", "start", (F.col("start") + F.col("size") + WINDOW - 1).alias("end")))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every word out that lies in a window of 35 words found anywhere else too.

    Windows are judged on the texts as they come in, so all copies of a passage
    go.  Words stand between ASCII white space.  Appends ``n_removed``, the number
    of words cut.  NULL, empty and shorter texts stay as they are; rows that repeat
    a key are documents of their own, and so are rows without one.
    """
    none = F.lit(-2 ** 63).cast("bigint")
    keyed = docs.withColumns({"__id": F.coalesce(docs[key].cast("bigint"), none), "__version": F.xxhash64(docs[text])})
    spans = (repeated_windows(keyed.select(F.col("__id").alias("id"), F.col("__version").alias("version"), F.col(text).alias("text")))
             .groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("__spans"))
             .withColumnsRenamed({"id": "__id", "version": "__version"}))
    joined = keyed.join(spans, ["__id", "__version"], "left").drop("__id", "__version")
    return cut_words(joined, text, "__spans", PLAIN_WORD)


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document are repeats, and a digest of the rest."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    cut = remove_repeated_passages(docs)
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    left = F.when(kept == "", 0).otherwise(F.length(kept) - F.length(F.replace(kept, F.lit(" "), F.lit(""))) + 1)
    return cut.select("doc_id", (left + F.col("n_removed")).cast("bigint").alias("n_words"), "n_removed",
                      F.sha2(kept, 256).alias("kept_sha256"))
