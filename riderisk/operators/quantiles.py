"""Exact quantiles without holding a group's values in one task.

``percentile`` keeps a map of every distinct value of a group in one reducer.
For a group holding a large share of all rows that does not scale, so exact
quantiles are found by rank selection instead:

1. count each group's values; every quantile ``p`` needs the order
   statistics at ranks ``floor(p (n-1))`` and ``ceil(p (n-1))``;
2. split each rank's current value window into equal-width buckets and count
   rows per bucket (a distributed aggregate of at most ``buckets`` rows per
   window); the bucket holding the rank becomes the next window, described
   exactly by its smallest and largest value - bucket numbers rise with the
   value, so the rows inside ``[min, max]`` of a bucket are exactly its rows;
3. repeat until a window holds one distinct value or at most ``max_rows``
   rows, then rank those rows with a window function partitioned by target.

Each pass reads only rows inside the open windows, and windows shrink by a
factor of ``buckets`` per pass.  The small per-bucket histograms come back to
the Spark driver; the data never does.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096
DEFAULT_MAX_ROWS = 200_000


def _windows_frame(spark: SparkSession, windows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(windows, "wid int, g string, wlo double, whi double")


def order_statistics(values: DataFrame, ranks: Mapping[str, Sequence[int]],
                     buckets: int = DEFAULT_BUCKETS, max_rows: int = DEFAULT_MAX_ROWS) -> dict:
    """Exact values at 0-based ``ranks`` per group of ``values(g string, v double)``.

    Returns ``{(group, rank): value}``.
    """
    spark = values.sparkSession
    stats = {r["g"]: r for r in values.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"),
                                                        F.max("v").alias("hi")).collect()}
    # Open searches: (group, rank) -> (window low, window high, rows below the window).
    open_ = {(g, r): (stats[g]["lo"], stats[g]["hi"], 0) for g, rs in ranks.items() if g in stats for r in rs}
    found: dict = {}
    while open_:
        windows = sorted({(g, lo, hi) for (g, _), (lo, hi, _) in open_.items()})
        index = {w: i for i, w in enumerate(windows)}
        frame = _windows_frame(spark, [(i, g, lo, hi) for (g, lo, hi), i in index.items()])
        inside = values.join(F.broadcast(frame), (values["g"] == frame["g"])
                             & (values["v"] >= frame["wlo"]) & (values["v"] <= frame["whi"]))
        width = F.col("whi") - F.col("wlo")
        bucket = F.when(width > 0, F.least(F.floor((F.col("v") - F.col("wlo")) / width * buckets),
                                           F.lit(buckets - 1))).otherwise(F.lit(0))
        hist = (inside.select("wid", bucket.alias("b"), "v").groupBy("wid", "b")
                .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
                .collect())
        per_window: dict[int, list] = {}
        for row in hist:
            per_window.setdefault(row["wid"], []).append(row)
        final: list[tuple] = []
        still_open = {}
        for (g, rank), (lo, hi, below) in open_.items():
            cells = sorted(per_window[index[(g, lo, hi)]], key=lambda r: r["b"])
            seen = below
            for cell in cells:
                if rank < seen + cell["n"]:
                    if cell["lo"] == cell["hi"]:
                        found[(g, rank)] = cell["lo"]
                    elif cell["n"] <= max_rows or (cell["lo"], cell["hi"]) == (lo, hi):
                        final.append((g, rank, cell["lo"], cell["hi"], seen))
                    else:
                        still_open[(g, rank)] = (cell["lo"], cell["hi"], seen)
                    break
                seen += cell["n"]
        if final:
            found.update(_rank_within(values, final))
        open_ = still_open
    return found


def _rank_within(values: DataFrame, targets: list[tuple]) -> dict:
    """Pick each target's rank among the few rows of its final window."""
    spark = values.sparkSession
    frame = spark.createDataFrame(targets, "g string, rank bigint, wlo double, whi double, below bigint")
    windows = frame.select("g", "wlo", "whi", "below").distinct().withColumn("wid", F.monotonically_increasing_id())
    rows = values.join(F.broadcast(windows), (values["g"] == windows["g"])
                       & (values["v"] >= windows["wlo"]) & (values["v"] <= windows["whi"]))
    # Each partition is one final window of at most max_rows rows.
    ranked = rows.select(windows["g"], "wlo", "whi", "below", "v",
                         (F.row_number().over(Window.partitionBy("wid").orderBy("v")) - 1).alias("_i"))
    picked = ranked.join(F.broadcast(frame), ["g", "wlo", "whi", "below"]).where(
        F.col("_i") + F.col("below") == F.col("rank"))
    return {(r["g"], r["rank"]): r["v"] for r in picked.select("g", "rank", "v").collect()}


def exact_quantiles(df: DataFrame, group: str, value: str, probs: Mapping[str, Sequence[float]],
                    buckets: int = DEFAULT_BUCKETS, max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Quantiles per group, interpolated linearly at position ``p * (n - 1)``.

    ``probs`` maps each group to its probabilities; returns ``group, p, q``.
    """
    spark = df.sparkSession
    # Every selection pass reads these two columns again; keep them.
    values = (df.select(F.col(group).cast("string").alias("g"), F.col(value).cast("double").alias("v"))
              .where(F.col("v").isNotNull() & F.col("g").isNotNull() & ~F.isnan("v"))
              .persist(StorageLevel.MEMORY_AND_DISK))
    counts = {r["g"]: r["n"] for r in values.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect()}
    needed: dict[str, set[int]] = {}
    plan = []
    for g, ps in probs.items():
        n = counts.get(g, 0)
        if n == 0:
            continue
        for p in ps:
            pos = p * (n - 1)
            lo = int(math.floor(pos))
            hi = min(lo + 1, n - 1)
            needed.setdefault(g, set()).update({lo, hi})
            plan.append((g, p, lo, hi, pos - lo))
    stats = order_statistics(values, {g: sorted(r) for g, r in needed.items()}, buckets, max_rows)
    values.unpersist()
    rows = [(g, float(p), stats[(g, lo)] + (stats[(g, hi)] - stats[(g, lo)]) * frac)
            for g, p, lo, hi, frac in plan]
    return spark.createDataFrame(rows, f"{group} string, p double, q double").orderBy(group, "p")
