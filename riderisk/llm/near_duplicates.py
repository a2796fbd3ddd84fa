"""Near-duplicate documents by weighted MinHash signatures thrown as darts.

A document's elements are its sequences of five words, weighted by how often they
occur.  Every unit of an element's weight is a region into which hashed darts fall
one after another; equal regions of two documents receive equal darts.  A dart
belongs to one coordinate of the signature, and each coordinate keeps the earliest.
Long documents need only a few darts from each region, so a signature costs little
more than reading the text.

Signatures are cut into bands.  Documents that share a band meet: each first with
the likeliest of its bands' first members, by four bits of every coordinate that
travel with the documents.  Where a band then still has documents that nothing links,
all its members are compared with each other, a bounded part of them in a task at a
time, which counts their common elements by matrix products and returns no more links
than it has documents.  All comparisons are exact, and linked documents form a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.llm.batches import pieces
from riderisk.llm.key_filter import broadcast_filter, may_hold
from riderisk.llm.words import Sequences, folded_units, mixed, word_hashes
from riderisk.session import checkpoint_dir, new_run_dir, table_path

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 24, 5  # a pair at the least similarity shares a band with a chance of 0.9999
COORDINATES = BANDS * ROWS
# Of a pair at the least similarity, 22.5 of the coordinates' four bits differ on average; more than 40 with a chance of 0.0001.
MOST_DIFFERENT = 40
DARTS = COORDINATES * (np.log(COORDINATES) + 5)  # expected for a document; a coordinate stays empty in one of 150
PIECE_BYTES = 1 << 18  # of text signed at once; the darts take many times as much memory
ID_BITS = 1 << 24  # of the filter for documents whose regions are needed
PART_BYTES = 1 << 22  # of a band's members that are compared with another such part
MEMBER_BYTES = 1 << 12  # that a member counts for besides its regions, so a part has at most 1024


def regions(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every unit of weight of every element, and each document's number of them.

    The n-th occurrence of an element in a document is the n-th unit of its weight.
    A document of fewer than five words has one element.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes)
    runs = Sequences(word_hashes([w for own in words for w in own]))
    counts = np.where(sizes > 0, np.maximum(sizes - SHINGLE + 1, 1), 0)
    document = np.repeat(np.arange(len(words)), counts)
    start = np.arange(len(document)) - np.repeat(np.cumsum(counts) - counts - (ends - sizes), counts)
    element = runs.between(start, np.minimum(start + SHINGLE, ends[document]))
    order = np.lexsort((element, document))
    element, document = element[order], document[order]
    new = np.ones(len(element), bool)
    new[1:] = (element[1:] != element[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    occurrence = np.arange(len(element)) - np.repeat(first, np.diff(first, append=len(element)))
    return mixed(element + occurrence.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)), counts


def signatures(region: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Each document's earliest dart for every coordinate; zeros without regions."""
    result = np.zeros((len(counts), COORDINATES), np.uint64)
    document = np.repeat(np.arange(len(counts)), counts)
    until = DARTS / np.maximum(counts, 1)
    left = counts > 0
    while left.any():
        chosen = left[document]
        place, owner = region[chosen], document[chosen]
        time = np.zeros(len(place))
        darts, owners, times = [], [], []
        throw = 0
        while len(place):  # the next dart into every region that has time left
            throw += 1
            dart = mixed(place + np.uint64(throw * 0x9E3779B97F4A7C15 % 2 ** 64))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53)
            inside = time < until[owner]
            place, owner, time = place[inside], owner[inside], time[inside]
            darts.append(mixed(dart[inside]))
            owners.append(owner)
            times.append(time)
        dart, owner, time = map(np.concatenate, (darts, owners, times))
        slot = owner * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
        order = np.lexsort((time, slot))
        slot, dart = slot[order], dart[order]
        first = np.flatnonzero(np.diff(slot, prepend=-1))
        filled = np.bincount(slot[first] // COORDINATES, minlength=len(counts))
        result.reshape(-1)[slot[first]] = dart[first]
        left &= filled < COORDINATES
        until = until * 2
    return result


def _sketches(found: np.ndarray) -> np.ndarray:
    """Four bits of every coordinate, sixteen coordinates to a number."""
    bits = np.zeros((len(found), -(-COORDINATES // 16), 16), np.uint64)
    bits.reshape(len(found), -1)[:, :COORDINATES] = found >> np.uint64(60)
    return (bits << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(axis=2, dtype=np.uint64).view(np.int64)


def _different(one: str, two: str) -> Column:
    """How many coordinates differ between two sketches."""
    total = F.lit(0)
    for i in range(-(-COORDINATES // 16)):
        bits = F.col(one)[i].bitwiseXOR(F.col(two)[i])
        either = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        either = either.bitwiseOR(F.shiftrightunsigned(either, 2))
        total = total + F.bit_count(either.bitwiseAND(F.lit(0x1111111111111111)))
    return total


def _signed(docs: DataFrame) -> DataFrame:
    """``id``, ``content`` (equal for equal words), the hashes of the bands, and the sketch."""
    odd = np.cumprod(np.full(ROWS, np.uint64(0x9E3779B97F4A7C15)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text", PIECE_BYTES):
                words = [folded_units(text or "") for text in piece.column("text").to_pylist()]
                found = signatures(*regions(words))
                bands = mixed((found.reshape(-1, BANDS, ROWS) * odd).sum(axis=2, dtype=np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array([xxhash.xxh3_128_digest(b" ".join(w)) for w in words], pa.binary()),
                     pa.array([row if w else None for row, w in zip(bands.view(np.int64), words)], pa.list_(pa.int64())),
                     pa.array(list(_sketches(found)), pa.list_(pa.int64()))],
                    ["id", "content", "bands", "sketch"])

    return docs.mapInArrow(run, "id bigint, content binary, bands array<bigint>, sketch array<bigint>")


def _regions_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``id`` and the sorted regions, as packed 32-bit hashes, of at least the wanted documents."""
    known = broadcast_filter(wanted, F.col("id"), ID_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(known.value, batch.column("id").to_numpy())))
            for piece in pieces(batch, "text", PIECE_BYTES):
                region, counts = regions([folded_units(text or "") for text in piece.column("text").to_pylist()])
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id"), pa.array([np.sort((region[a:b] >> np.uint64(32)).astype(np.uint32)).tobytes() for a, b in zip(ends - counts, ends)], pa.binary())],
                    ["id", "regions"])

    return docs.mapInArrow(run, "id bigint, regions binary")


def _similar(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """The pairs whose weighted Jaccard similarity is at least ``SIMILARITY``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = batch.column("one"), batch.column("two")
            keep = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                a, b = (np.frombuffer(side[row].as_buffer(), np.uint32) for side in (one, two))
                if min(len(a), len(b)) >= SIMILARITY * max(len(a), len(b)):
                    both = np.sort(np.concatenate([a, b]), kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    keep[row] = common >= SIMILARITY * (len(both) - common) - 1e-9
            yield batch.select(["id", "hub"]).filter(pa.array(keep))

    return (pairs.join(known.select("id", F.col("regions").alias("one")), "id")
            .join(known.select(F.col("id").alias("hub"), F.col("regions").alias("two")), "hub")
            .select("id", "hub", "one", "two").mapInArrow(run, "id bigint, hub bigint"))


def common_regions(members: list[np.ndarray]) -> np.ndarray:
    """How many regions each two of the members have in common."""
    n = len(members)
    member = np.repeat(np.arange(n), [len(m) for m in members])
    region = np.concatenate(members)
    order = np.argsort(region, kind="stable")
    member, region = member[order], region[order]
    starts = np.flatnonzero(np.diff(region, prepend=region[:1] - np.uint32(1)))
    sizes = np.diff(starts, append=len(region))
    common = np.zeros((n, n), np.float32)
    # Regions of few members are counted pair by pair, the others by products of member-region matrices.
    few = n // 16
    size = np.repeat(sizes, sizes)
    place = np.arange(len(region)) - np.repeat(starts, sizes)
    rare = np.flatnonzero((size > 1) & (size <= few))
    for step in range(1, few):
        rare = rare[place[rare] + step < size[rare]]
        if not len(rare):
            break
        np.add.at(common, (member[rare], member[rare + step]), 1)
    common += common.T
    frequent = (size > 1) & (size > few)
    member, column = member[frequent], np.repeat(np.arange(len(sizes)), sizes)[frequent]
    column = np.cumsum(np.diff(column, prepend=column[:1]) != 0)
    width = max(1, (1 << 21) // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((n, min(width, int(column[-1]) + 1 - first)), np.float32)
        holds[member[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    return common


def new_links(members: list[np.ndarray], component: np.ndarray) -> list[tuple[int, int]]:
    """Places of similar members that join all components which any similar members join."""
    sizes = np.array([len(m) for m in members], np.float64)
    _, group = np.unique(component, return_inverse=True)
    common = common_regions(members)
    found = []
    for i in range(len(members)):
        near = common[i, :i] >= SIMILARITY * (sizes[i] + sizes[:i] - common[i, :i]) - 1e-9
        for j in np.flatnonzero(near & (group[:i] != group[i])).tolist():
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                found.append((i, j))
    return found


def _links_within(members: DataFrame, known: DataFrame) -> DataFrame:
    """Links between the components of each band, from comparing all its members.

    Takes ``id, band, component``.  A large band is dealt into parts, and each two of
    them meet in a task of their own.
    """
    parts = members.join(known.select("id", "size"), "id").groupBy("band").agg(
        F.ceil(F.sum(F.col("size") + MEMBER_BYTES) / PART_BYTES).cast("int").alias("parts"),
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("all")).dropDuplicates(["n", "all"])  # bands with the same members count once
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    others = F.when(F.col("parts") == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), F.col("parts") - 1), F.col("own")))
    dealt = (members.join(parts, "band").withColumn("own", own).withColumn("other", F.explode(others))
             .select("band", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"), "id", "component")
             .join(known.select("id", "regions"), "id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, ids, component, members = None, [], [], []

        def links() -> pa.RecordBatch:
            found = new_links(members, np.array(component)) if len(set(component)) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[i] for i, _ in found], pa.int64()), pa.array([ids[j] for _, j in found], pa.int64())], ["id", "hub"])

        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("band", "one", "two", "id", "component")]
            for row, (*here, key, label) in enumerate(zip(*columns)):
                if here != meeting:
                    if ids:
                        yield links()
                    meeting, ids, component, members = here, [], [], []
                ids.append(key)
                component.append(label)
                members.append(np.frombuffer(batch.column("regions")[row].as_py(), np.uint32))
        if ids:
            yield links()

    keys = ["band", "one", "two"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "id bigint, hub bigint")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is linked to by any path.

    Takes ``id, hub``.  Every round links each node's neighbours to the smallest of
    them, until only such links are left.
    """
    edges = links.select(F.greatest("id", "hub").alias("id"), F.least("id", "hub").alias("hub")).where("id != hub").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("hub", "id"))
        least = both.groupBy("id").agg(F.least(F.min("hub"), F.col("id")).alias("least"))
        larger = both.join(least, "id").where("hub > id").select(F.col("hub").alias("id"), F.col("least").alias("hub")).distinct()
        least = larger.groupBy("id").agg(F.min("hub").alias("least"))
        smaller = larger.join(least, "id")
        edges = (smaller.select(F.col("hub").alias("id"), F.col("least").alias("hub")).where("id != hub")
                 .union(least.select("id", "least")).distinct().checkpoint())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "hub").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select("id", F.col("hub").alias("component"))
        before = state


def _links(classes: DataFrame) -> DataFrame:
    return classes.select("id", F.col("component").alias("hub"))


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of bands that still hold more than one class, with their classes."""
    known = (members.select("id", "band").join(classes, "id", "left")
             .select("id", "band", F.coalesce("component", "id").alias("component")))
    split = known.groupBy("band").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    return known.join(split.select("band"), "band", "left_semi").checkpoint()


def _numbered(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, bool]:
    """Append ``__row``, a number for each different pair of key and text, and tell whether it is just the key.

    The numbers rise with the keys; rows without a key come last.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.withColumn("__row", docs[key].cast("bigint"))
    if keyed.groupBy("__row").count().where("__row IS NULL OR count > 1").isEmpty():
        return keyed, True
    marked = keyed.withColumnRenamed("__row", "__key").withColumn("__version", F.xxhash64(docs[text].cast("string")))
    order = (marked.select(F.col("__key").alias("__k"), F.col("__version").alias("__v")).distinct()
             .orderBy(F.asc_nulls_last("__k"), "__v").withColumn("__row", F.monotonically_increasing_id()).checkpoint())
    return (marked.join(order, F.col("__key").eqNullSafe(F.col("__k")) & (F.col("__version") == F.col("__v")))
            .select(*docs.columns, "__row").dropDuplicates(["__row"])), False


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key and ``class_id``, the smallest key of its class.

    Documents are linked if their weighted sequences of five words have a Jaccard
    similarity of at least 0.8; letter case and ASCII punctuation do not count, and
    each character of a script written without spaces is a word.
    Texts without words are copies of each other.  Different texts under one key are
    documents of their own.  Rows without a key are compared too, but not listed.
    """
    rows, is_key = _numbered(docs, key, text)
    classes = _classes(rows.select(F.col("__row").alias("id"), rows[text].cast("string").alias("text")))
    if is_key:
        return classes.select(F.col("id").alias(key), "class_id")
    names = rows.select(F.col("__row").alias("id"), rows[key].cast("bigint").alias("name")).where("name IS NOT NULL")
    first = names.select(F.col("id").alias("class_id"), F.col("name").alias("first"))
    return classes.join(names, "id").join(first, "class_id").select(F.col("name").alias(key), F.col("first").alias("class_id"))


def _classes(texts: DataFrame) -> DataFrame:
    """``id`` and ``class_id``, the smallest id of its class, for texts with an id each."""
    spark = texts.sparkSession
    stored = new_run_dir(spark, "signatures")
    _signed(texts).write.parquet(stored)
    signed = spark.read.parquet(stored)
    # One document stands for all with the same words.
    content = signed.groupBy("content").agg(F.min("id").alias("first"), F.first("bands").alias("bands"))
    members = content.where("bands IS NOT NULL").select(F.col("first").alias("id"), F.explode(F.array_distinct("bands")).alias("band"))
    met = members.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    # Most bands have one document, so sketches are added only to what is left.
    members = members.join(met.select("band"), "band", "left_semi").join(signed.select("id", "sketch"), "id").checkpoint()
    features = new_run_dir(spark, "near-duplicate-regions")
    _regions_of(texts, members.select("id").distinct()).withColumn("size", F.length("regions")).write.parquet(features)
    known = spark.read.parquet(features)
    copies = signed.join(content.select("content", "first"), "content").select("id", F.col("first").alias("hub"))
    # First compare each document with the likeliest of its bands' first members, which links most of a large group.
    first = members.groupBy("band").agg(F.min_by(F.struct(F.col("id").alias("hub"), F.col("sketch").alias("hub_sketch")), "id").alias("first")).select("band", "first.*")
    near = (members.join(first, "band").where("id != hub").withColumn("different", _different("sketch", "hub_sketch"))
            .where(F.col("different") <= MOST_DIFFERENT).groupBy("id").agg(F.min(F.struct("different", "hub"))["hub"].alias("hub")))
    classes = components(_similar(near, known))
    unsettled = _unsettled(members, classes)
    if not unsettled.isEmpty():
        classes = components(_links(classes).union(_links_within(unsettled, known)))
    return (copies.join(classes.withColumnRenamed("id", "hub"), "hub", "left")
            .select("id", F.coalesce("component", "hub").alias("class_id")))


def keep_one_of_each_class(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class: that with the smallest key, or any if none has a key."""
    rows, _ = _numbered(docs, key, text)
    classes = _classes(rows.select(F.col("__row").alias("id"), rows[text].cast("string").alias("text")))
    first = classes.where("id = class_id").select(F.col("id").alias("__row"))
    return rows.join(first, "__row", "left_semi").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return near_duplicate_classes(docs)
