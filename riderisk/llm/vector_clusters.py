"""Group vectors around centroids, exactly and the same on any cluster.

Vectors become whole numbers, so sums, means and distances are exact and don't
depend on the order of the rows.  In each round the centroids are put into a
vantage-point tree: a node's centroid parts those below it into near and far
ones.  The tree goes to every task, where each vector searches it best first: it
opens the branch that may hold the closest centroid, and leaves out those that
lie farther away than the best one found.  Branches just as far are opened too,
since of equally near centroids the one with the lower number wins.

Tasks add up the vectors of each centroid and send only the sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riderisk.session import table_path

SIZE = 64  # components of a vector
SCALE = 256  # a component x becomes floor(SCALE * x)
CENTROIDS = 40
ROUNDS = 5
SEED = 2
LEAF = 4  # centroids in a leaf of the tree
BLOCK = 4096  # vectors that search side by side
LARGEST = 1 << 27  # components beyond this would not leave room for squared distances in 64 bits


class VantageTree:
    """Centroids in a tree, for the search of many vectors side by side.

    Node ``i`` has the centroid ``vantage[i]`` and up to two branches; a branch
    knows between which distances from that centroid its own centroids lie.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.vantage: list[int] = []
        self.branches: list[list[tuple[int, float, float]]] = []
        self.leaves: list[np.ndarray] = []
        self._build(np.arange(len(centroids)))

    def _build(self, numbers: np.ndarray) -> int:
        node = len(self.vantage)
        self.vantage.append(int(numbers[0]))
        self.branches.append([])
        rest = numbers[1:]
        self.leaves.append(rest if len(rest) <= LEAF else rest[:0])
        if len(rest) > LEAF:
            distance = np.sqrt(squared_distances(self.centroids[rest], self.centroids[numbers[0]]))
            order = np.argsort(distance, kind="stable")
            for half in np.array_split(order, 2):
                self.branches[node].append((self._build(rest[half]), float(distance[half[0]]), float(distance[half[-1]])))
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the lowest number of equals."""
        found = [self._search(vectors[i:i + BLOCK]) for i in range(0, len(vectors), BLOCK)]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *(f[0] for f in found)]), np.concatenate([none, *(f[1] for f in found)])

    def _search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        count = len(vectors)
        best = np.full(count, np.iinfo(np.int64).max)
        number = np.full(count, len(self.centroids))
        # The least distance that a centroid below each node can have; infinite once opened or ruled out.
        least = np.full((count, len(self.vantage)), np.inf)
        least[:, 0] = 0
        active = np.arange(count)
        while len(active):
            node = least[active].argmin(axis=1)
            bound = least[active, node]
            # Roots are rounded, so a branch has to be farther by more than that to be left out.
            open_ = bound <= np.sqrt(best[active].astype(np.float64)) * (1 + 1e-12) + 1e-9
            active, node, bound = active[open_], node[open_], bound[open_]
            least[active, node] = np.inf
            order = np.argsort(node, kind="stable")
            for chosen in np.split(order, np.flatnonzero(np.diff(node[order])) + 1) if len(order) else []:
                own, at, before = active[chosen], int(node[chosen[0]]), bound[chosen]
                distance = self._compare(vectors, own, self.vantage[at], best, number)
                for centroid in self.leaves[at]:
                    self._compare(vectors, own, int(centroid), best, number)
                root = np.sqrt(distance.astype(np.float64))
                for branch, inner, outer in self.branches[at]:
                    least[own, branch] = np.maximum(before, np.maximum(root - outer, inner - root))
        return number, best

    def _compare(self, vectors: np.ndarray, own: np.ndarray, centroid: int, best: np.ndarray, number: np.ndarray) -> np.ndarray:
        distance = squared_distances(vectors[own], self.centroids[centroid])
        closer = (distance < best[own]) | ((distance == best[own]) & (centroid < number[own]))
        best[own[closer]], number[own[closer]] = distance[closer], centroid
        return distance


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def whole_vectors(column: pa.Array, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Places and whole-number components of the vectors that have ``size`` finite components."""
    places = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    values = column.take(pa.array(places)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    values = np.floor(values[finite] * SCALE)
    if (np.abs(values) > LARGEST).any():
        raise ValueError(f"components must lie within {LARGEST // SCALE} of zero")
    return places[finite], values.astype(np.int64)


def first_centroids(vectors: DataFrame, key: str, vector: str, count: int, size: int) -> np.ndarray:
    """The vectors whose keys have the lowest hashes; equal keys in order of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, points = whole_vectors(batch.column(1), size)
            flat = pa.array(points.ravel())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(places)),
                                              pa.ListArray.from_arrays(pa.array(np.arange(len(points) + 1, dtype=np.int32) * size), flat)], ["key", "point"])

    known = vectors.select(vectors[key].cast("string").alias("key"), vectors[vector].alias("point")).mapInArrow(run, "key string, point array<long>")
    order = F.sha2(F.concat(F.lit(f"{SEED}:"), "key"), 256).asc_nulls_last()
    return np.array([row["point"] for row in known.orderBy(order, "point").limit(count).collect()], np.int64).reshape(-1, size)


def _sums(vectors: DataFrame, vector: str, centroids: np.ndarray) -> dict[int, tuple[int, int, np.ndarray]]:
    """Number of vectors, sum of squared distances and component sums of each centroid that has vectors."""
    count, size = centroids.shape
    sent = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, size + 2), np.int64)
        for batch in batches:
            _, points = whole_vectors(batch.column(0), size)
            number, distance = sent.value.nearest(points)
            order = np.argsort(number, kind="stable")
            found, starts = np.unique(number[order], return_index=True)
            if len(found):
                totals[found] += np.add.reduceat(np.column_stack([np.ones_like(distance), distance, points])[order], starts)
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(used, size + 2)), pa.array(np.tile(np.arange(size + 2), len(used))),
                                          pa.array(totals[used].ravel())], ["cluster", "place", "total"])

    rows = (vectors.select(vector).mapInArrow(run, "cluster long, place long, total long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
    totals = np.zeros((count, size + 2), np.int64)
    for row in rows:
        totals[row["cluster"], row["place"]] = row["total"]
    sent.unpersist()
    return {k: (int(t[0]), int(t[1]), t[2:]) for k, t in enumerate(totals) if t[0]}


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = CENTROIDS,
                    rounds: int = ROUNDS, size: int = SIZE) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to a centroid; return the vectors and the clusters.

    Only vectors with exactly ``size`` components, none NULL or infinite or not a
    number, take part; repeated rows count each time.  The first centroids are the
    ``count`` vectors of the lowest key hashes, or all if there are fewer; equal
    ones stay separate clusters, of which the first gets the vectors.  A centroid
    without vectors stays where it is.  The vectors come back with all their
    columns and ``cluster`` and ``distance``, which replace columns of those names;
    ``distance`` is squared.  Clusters have ``cluster``, ``centroid``, ``vectors``
    and ``inertia``, the sum of their distances.

    The input is read once a round.
    """
    spark = vectors.sparkSession
    centroids = first_centroids(vectors, key, vector, count, size)
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for cluster, (own, _, total) in _sums(vectors, vector, centroids).items():
            moved[cluster] = total // own
        if (moved == centroids).all():
            break
        centroids = moved
    found = _sums(vectors, vector, centroids) if len(centroids) else {}
    clusters = spark.createDataFrame(
        [(k, point.tolist(), *found.get(k, (0, 0))[:2]) for k, point in enumerate(centroids)],
        "cluster int, centroid array<long>, vectors long, inertia long")
    return _assigned(vectors, vector, centroids, size), clusters


def _assigned(vectors: DataFrame, vector: str, centroids: np.ndarray, size: int) -> DataFrame:
    kept = [f for f in vectors.schema.fields if f.name.lower() not in ("cluster", "distance")]
    names = [f.name for f in kept]
    sent = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids) if len(centroids) else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, points = whole_vectors(batch.column(names.index(vector)), size)
            if len(places):
                number, distance = sent.value.nearest(points)
                own = batch.take(pa.array(places))
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(number.astype(np.int32)), pa.array(distance)], [*names, "cluster", "distance"])

    new = [T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())]
    return vectors.select(*names).mapInArrow(run, T.StructType(kept + new))


def run_vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with its distance and what its cluster sums up to."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings")).select("vec_id", "embedding")
    assigned, clusters = cluster_vectors(vectors)
    rows = clusters.collect()
    inertia = sum(row["inertia"] for row in rows)
    digests = spark.createDataFrame(
        [(row["cluster"], row["inertia"], inertia, hashlib.sha256(",".join(map(str, row["centroid"])).encode()).hexdigest()) for row in rows],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.drop("embedding").join(F.broadcast(digests), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
