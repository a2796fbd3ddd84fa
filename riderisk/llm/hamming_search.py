"""Exact nearest neighbours of binary codes by Hamming distance.

Codes are cut into segments, and each segment's value is indexed.  More codes get
longer segments, so that a value has about as many codes in any table.  A search
looks up every value within a radius of the query's segments.  Once radius r has
been searched in all m segments, no code at a distance of up to m * (r + 1) - 1 can
have been missed, so a query is finished as soon as its k-th verified distance lies
within that.  The others go on with the next radius, which lets only codes through
that are no further than the k-th found so far.
"""

from __future__ import annotations

from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riderisk.session import checkpoint_dir, table_path

SHORTEST, LONGEST = 8, 22  # bits of a segment


def sign_code(vector: Column, dimensions: int = 64) -> Column:
    """A vector's signs as an array of 64-bit words; missing values count as negative.

    A NULL vector has no code.
    """
    words = []
    for first in range(0, dimensions, 64):
        bits = [F.when(F.coalesce(F.get(vector, F.lit(i)) > 0, F.lit(False)), F.shiftleft(F.lit(1).cast("bigint"), i - first))
                .otherwise(F.lit(0).cast("bigint")) for i in range(first, min(first + 64, dimensions))]
        words.append(reduce(lambda a, b: a.bitwiseOR(b), bits))
    return F.when(vector.isNotNull(), F.array(*words))


def segment_borders(codes: int) -> list[int]:
    """Where to cut a 64-bit word, so that a segment has no more values than there are codes."""
    longest = min(max(int(log2(max(codes, 1))), SHORTEST), LONGEST)
    parts = -(-64 // longest)
    return [64 * i // parts for i in range(parts + 1)]


def _segments(code: Column, words: int, borders: list[int]) -> list[Column]:
    return [F.shiftrightunsigned(code[w], start).bitwiseAND(F.lit((1 << end - start) - 1)).cast("int")
            for w in range(words) for start, end in zip(borders, borders[1:])]


def _probes(queries: DataFrame, words: int, borders: list[int], radius: int) -> DataFrame:
    """The values that differ in ``radius`` bits from a query's segments, where these can hold a code within its bound.

    If all segments of a code differ in ``radius`` bits or more, and the first j of m
    in still more, its distance is at least m * radius + j.
    """
    widths = F.array(*[F.lit(end - start) for start, end in zip(borders, borders[1:])] * words)
    segments = words * (len(borders) - 1)
    probes = (queries.select("query", "bound", F.posexplode(F.array(*_segments(F.col("query"), words, borders))).alias("segment", "value"))
              .where(F.col("segment") <= F.col("bound") - segments * radius).withColumn("width", widths[F.col("segment")]).withColumn("next", F.lit(0)))
    for _ in range(radius):  # flip one more bit, above those flipped before
        flipped = probes.where("next < width").withColumn("bit", F.explode(F.sequence("next", F.col("width") - 1)))
        probes = flipped.select("query", "bound", "segment", F.expr("value ^ shiftleft(1, bit)").alias("value"), "width", (F.col("bit") + 1).alias("next"))
    return probes.select("query", "bound", "segment", "value")


def _candidates(queries: DataFrame, indexed: DataFrame, words: int, borders: list[int], radius: int) -> DataFrame:
    """Codes within the queries' bounds whose closest segment differs in ``radius`` bits."""
    distance = reduce(lambda a, b: a + b, [F.bit_count(F.col("query")[w].bitwiseXOR(F.col("code")[w])) for w in range(words)])
    apart = [F.bit_count(a.bitwiseXOR(b)) for a, b in zip(_segments(F.col("query"), words, borders), _segments(F.col("code"), words, borders))]
    # A code is taken where its closest segment meets, the first of equals, and so only once.
    closest = F.array_position(F.array(*apart), F.array_min(F.array(*apart))) - 1
    return (_probes(queries, words, borders, radius).join(indexed, ["segment", "value"])
            .where((distance <= F.col("bound")) & (closest == F.col("segment")))
            .select("query", "code", "first_id", distance.alias("distance")))


def search(codes: DataFrame, queries: DataFrame, k: int = 10, key: str = "id", code: str = "code", words: int = 1) -> DataFrame:
    """The ``k`` nearest codes of every query: ``query_id, rank, neighbour_id, distance``.

    Both inputs have a key and a code of ``words`` 64-bit words; rows without a
    code are left out.  Equal distances are ordered by key, a query that is among
    the codes finds itself, and fewer than ``k`` codes are all returned.  Repeated
    rows of the codes are neighbours in their own right; repeated queries count once.
    """
    spark = codes.sparkSession
    checkpoint_dir(spark)
    rows = codes.select(codes[key].alias("id"), codes[code].alias("code")).where("code IS NOT NULL")
    asked = queries.select(queries[key].alias("query_id"), queries[code].alias("query")).where("query IS NOT NULL").distinct()
    # Equal codes share one entry that keeps the k smallest keys, all that a result can hold.
    first = rows.withColumn("n", F.row_number().over(Window.partitionBy("code").orderBy("id"))).where(F.col("n") <= k)
    entries = first.groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")).checkpoint()
    borders = segment_borders(entries.count())
    segments, widest = words * (len(borders) - 1), max(end - start for start, end in zip(borders, borders[1:]))
    indexed = entries.select(F.posexplode(F.array(*_segments(F.col("code"), words, borders))).alias("segment", "value"), "code",
                             F.col("ids")[0].alias("first_id"))
    open_queries = asked.select("query").distinct().withColumn("bound", F.lit(64 * words)).checkpoint()
    found = finished = None
    for radius in range(widest + 1):
        new = _candidates(open_queries, indexed, words, borders, radius)
        every = new if found is None else new.unionByName(found)
        order = Window.partitionBy("query").orderBy("distance", "first_id")
        found = every.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).drop("n").checkpoint()
        covered = segments * (radius + 1) - 1
        state = found.groupBy("query").agg(F.count("*").alias("n"), F.max("distance").alias("furthest"))
        done = state.where((F.col("n") >= k) & (F.col("furthest") <= covered)) if radius < widest else open_queries
        settled = found.join(done.select("query"), "query", "left_semi")
        finished = settled if finished is None else finished.unionByName(settled)
        bounds = state.where(F.col("n") >= k).select("query", "furthest")
        open_queries = (open_queries.join(done.select("query"), "query", "left_anti").join(bounds, "query", "left")
                        .select("query", F.coalesce("furthest", "bound").alias("bound")).checkpoint())
        if open_queries.isEmpty():
            break
        found = found.join(open_queries, "query", "left_semi")
    neighbours = finished.join(entries, "code").select("query", "distance", F.explode("ids").alias("neighbour_id"))
    ranked = neighbours.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy("distance", "neighbour_id")))
    return asked.join(ranked.where(F.col("rank") <= k), "query").select("query_id", "rank", "neighbour_id", F.col("distance").cast("int"))


def run_vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by their signs, of every vector whose id is divisible by 100."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return search(codes, codes.where(F.col("id") % 100 == 0), k=10)
