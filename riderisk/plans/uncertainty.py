"""How far the risk figures can be trusted: fair rates for quiet stations and resampled intervals.

Rates are drawn towards the overall one by a gamma prior fitted to all stations.  The
fit takes one pass over the station table for each step and only sums come back.

Intervals come from resampling the collisions with replacement.  A figure depends on a
resample only through how often each different value was drawn, and these numbers follow
a multinomial distribution.  So the collisions are counted by value once, and resamples
are drawn from the counts: the cost grows with stations, not with collisions times
resamples, and the distribution is exactly that of drawing rows.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riderisk.functions.stats import digamma, log_gamma, trigamma
from riderisk.plans import exposure, inputs, stations
from riderisk.session import job_dir, stored

LOG = logging.getLogger(__name__)
RESAMPLES = 1000
SEED = 11
SHARES = (0.025, 0.975)
FIT_STEPS = 60
INTERVAL_SCHEMA = "kind string, name string, value double, ci_lo double, ci_hi double"


# ---------------------------------------------------------------- fair rates

def _likelihoods(counts: DataFrame, candidates: list[tuple[float, float]]) -> list:
    """Log-likelihood, gradient and second derivatives at each (ln a, ln of the mean rate), in one pass."""
    points = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(math.exp(t)).alias("a"), F.lit(m).alias("m"))
                       for i, (t, m) in enumerate(candidates)])
    c, a, m, x = F.col("c"), F.col("p.a"), F.col("p.m"), F.col("x")
    by_a = digamma(c + a) - digamma(a) - F.log1p(x / a) + (x - c) / (a + x)
    by_aa = trigamma(c + a) - trigamma(a) + x / (a * (a + x)) - (x - c) / F.pow(a + x, 2)
    rows = (counts.select("c", "e", F.explode(points).alias("p")).withColumn("x", F.exp(F.col("p.m")) * F.col("e"))
            .groupBy("p.i").agg(
                F.sum(log_gamma(c + a) - log_gamma(a) - c * F.ln(a) + c * m - (a + c) * F.log1p(x / a)).alias("fit"),
                F.sum(a * by_a).alias("t"), F.sum(a * (c - x) / (a + x)).alias("m"),
                F.sum(a * a * by_aa + a * by_a).alias("tt"), F.sum(a * x * (c - x) / F.pow(a + x, 2)).alias("tm"),
                F.sum(-a * x * (a + c) / F.pow(a + x, 2)).alias("mm")))
    return sorted(rows.collect(), key=lambda r: r["i"])


def fit_rate_prior(counts: DataFrame) -> tuple[float, float] | None:
    """Shape ``a`` and rate ``b`` of the gamma prior that makes the counts most likely.

    ``counts`` has the columns ``c`` (collisions) and ``e`` (exposure, above 0).  None
    if the counts vary no more than by chance, so that ever larger values fit better.
    """
    total = counts.agg(F.sum("c").alias("c"), F.sum("e").alias("e")).first()
    if not total["c"]:
        return None
    mean = total["c"] / total["e"]
    excess = counts.agg(F.sum(F.pow(F.col("c") - mean * F.col("e"), 2) - F.col("c"))).first()[0]
    starts = [(k * math.log(4), math.log(mean)) for k in range(-5, 11)]
    tried = _likelihoods(counts, starts)
    best = max(tried, key=lambda r: r["fit"])
    by_chance = total["c"] * math.log(mean) - total["c"]
    if excess <= 0 and best["fit"] <= by_chance + 1e-6:
        return None
    at = starts[best["i"]]
    for _ in range(FIT_STEPS):
        # Newton's step where the surface is a hilltop, else uphill; the best of several lengths is taken.
        det = best["tt"] * best["mm"] - best["tm"] ** 2
        if best["tt"] < 0 and det > 0:
            step = ((best["tm"] * best["m"] - best["mm"] * best["t"]) / det, (best["tm"] * best["t"] - best["tt"] * best["m"]) / det)
        else:
            size = math.hypot(best["t"], best["m"]) or 1.0
            step = (best["t"] / size, best["m"] / size)
        longest = max(map(abs, step))
        step = tuple(s * min(1.0, 2 / longest) if longest else 0.0 for s in step)
        shares = [1.0] if longest < 1e-3 else [1.0, 0.5, 0.2, 0.05, 0.01]
        points = [(at[0] + s * step[0], at[1] + s * step[1]) for s in shares]
        best = max(_likelihoods(counts, points), key=lambda r: r["fit"])
        at = points[best["i"]]
        if longest < 1e-7:
            break
    return math.exp(at[0]), math.exp(at[0] - at[1])


def station_risk_credibility(index: DataFrame) -> tuple[DataFrame, tuple[float, float] | None]:
    """Each station's collision rate for 10,000 trips, as counted and as credible, and the fitted prior.

    The credible rate is the expected one given the station's own count: the fewer
    trips, the closer to the overall rate.  Without a prior it is the overall rate.
    """
    exposed = F.col("trip_count") / F.lit(float(stations.PER_DEPARTURES))
    rows = stored(index.select("name", "trip_count", "crash_count", exposed.alias("e")))
    counts = rows.select(F.col("crash_count").cast("double").alias("c"), "e")
    prior = fit_rate_prior(counts)
    LOG.info("collision rates: gamma prior (a, b) = %s", prior)
    if prior:
        credible = (F.col("crash_count") + prior[0]) / (F.col("e") + prior[1])
    else:
        overall = counts.agg(F.try_divide(F.sum("c"), F.sum("e"))).first()[0]
        credible = F.lit(overall).cast("double")
    return rows.select("name", "trip_count", "crash_count", (F.col("crash_count") / F.col("e")).alias("crash_rate"),
                       credible.alias("credible_rate")), prior


# ---------------------------------------------------------------- intervals

def _resampled(total: int, resamples: int, seed: int):
    """Function that draws resamples of ``total`` collisions for each row's counted values."""
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.itertuples(index=False):
                if row.amounts is None or not len(row.amounts):
                    found.append((0.0, 0.0))
                    continue
                # Seeded by the row's own name, so that partitions don't matter.
                digest = hashlib.sha256(f"{seed}:{row.kind}:{row.name}".encode()).digest()
                amounts, shares = np.array(row.amounts, float), np.array(row.times, float) / total
                drawn = np.random.default_rng(int.from_bytes(digest[:8], "little")).multinomial(
                    total, np.append(shares, max(0.0, 1 - shares.sum())), size=resamples)[:, :-1]
                values = drawn @ amounts * row.scale
                if row.kind == "borough":
                    size = drawn.sum(axis=1)
                    values = values[size > 0] / size[size > 0]
                found.append(tuple(np.quantile(values, SHARES, method="inverted_cdf")) if len(values) else (None, None))
            lo, hi = zip(*found) if found else ((), ())
            yield pd.DataFrame({"kind": batch["kind"], "name": batch["name"], "value": batch["value"],
                                "ci_lo": np.array(lo, float), "ci_hi": np.array(hi, float)})
    return draw


def _counted(values: DataFrame) -> DataFrame:
    """``name``, with its different values in ascending order and how often each occurs."""
    pairs = F.sort_array(F.collect_list(F.struct("amount", "times")))
    return (values.groupBy("name", "amount").agg(F.count(F.lit(1)).alias("times")).groupBy("name").agg(pairs.alias("p"))
            .select("name", F.col("p.amount").alias("amounts"), F.col("p.times").alias("times")))


def risk_intervals(trips: DataFrame, collisions: DataFrame, resamples: int = RESAMPLES, seed: int = SEED) -> DataFrame:
    """95% intervals of every station's risk index and every borough's mean injuries per collision.

    The same seed gives the same rows on any partitioning.  Stations without collisions
    that hurt a cyclist have 0 for both ends.
    """
    collisions = stored(collisions)
    known = stored(stations.station_stats(trips))
    hurt = (stations.INJURY_WEIGHT * F.coalesce("cyclist_injured", F.lit(0)) + stations.DEATH_WEIGHT * F.coalesce("cyclist_killed", F.lit(0)))
    scores = _counted(stations.station_crash_pairs(known, collisions).select("name", hurt.cast("double").alias("amount")).where("amount <> 0"))
    per_trip = F.lit(float(stations.PER_DEPARTURES)) / F.col("trip_count")
    by_station = (stations.index_of_stations(known, collisions).select("name", F.col("risk_index").alias("value"), per_trip.alias("scale"))
                  .join(scores, "name", "left").select(F.lit("station").alias("kind"), "name", "value", "scale", "amounts", "times"))
    injured = _counted(collisions.where("borough IS NOT NULL AND cyclist_injured IS NOT NULL")
                       .select(F.col("borough").alias("name"), F.col("cyclist_injured").cast("double").alias("amount")))
    by_borough = (exposure.borough_severity_ci(collisions).select(F.col("borough").alias("name"), F.col("mean").alias("value"))
                  .join(injured, "name").select(F.lit("borough").alias("kind"), "name", "value", F.lit(1.0).alias("scale"), "amounts", "times"))
    return by_station.unionByName(by_borough).mapInPandas(_resampled(collisions.count(), resamples, seed), INTERVAL_SCHEMA)


# ---------------------------------------------------------------- jobs

def run_station_risk_credibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair rates of all stations; the fitted prior is logged and stored as ``prior``."""
    rates, prior = station_risk_credibility(stations.run_station_safety_index_unstored(spark, data_dir))
    (spark.createDataFrame([prior or (None, None)], "a double, b double").coalesce(1)
     .write.mode("overwrite").parquet(job_dir(spark, "station_risk_credibility") + "/prior"))
    return rates


def run_risk_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_intervals(inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir))
