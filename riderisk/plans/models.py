"""Station risk models: standardised features, k-means risk archetypes named
as insurance tiers, a liability watchlist and a high-risk classifier.

The inputs are per-station rows of the station safety index, so every model
works on an aggregated table whose size is the number of stations.  Fitting
uses Spark MLlib (distributed k-means and random forest); the statistics
around it (means, deviations, medians, metrics) are DataFrame aggregates.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riderisk.functions.categories import borough_code
from riderisk.operators.quantiles import order_statistics
from riderisk.operators.sampling import key_uniform
from riderisk.plans import routes as route_plans
from riderisk.plans import inputs, stations
from riderisk.session import checkpoint_dir, job_dir, stored

INJURY_COST = 35000
DEATH_COST = 500000
SEED = 42
CLUSTERS = 4
RESTARTS = 10
TREES = 100
MAX_TREE_DEPTH = 30  # the deepest MLlib allows; stands in for "no depth cap"
TEST_SHARE = 0.2

TIER_COLUMNS = ("name", "borough", "zip_code", "trip_count", "risk_index", "injuries", "deaths",
                "cluster", "insurance_tier")


def station_feature_scaling(index: DataFrame) -> DataFrame:
    """Z-scores of trip volume and risk index (population deviation; 0 if constant)."""
    trips = F.coalesce(F.col("trip_count").cast("double"), F.lit(0.0))
    risk = F.coalesce(F.col("risk_index"), F.lit(0.0))
    base = index.select("name", trips.alias("_t"), risk.alias("_r"))
    stats = base.agg(F.avg("_t").alias("mt"), F.stddev_pop("_t").alias("st"),
                     F.avg("_r").alias("mr"), F.stddev_pop("_r").alias("sr"))

    def z(value, mean, sd):
        return F.when(F.col(sd) > 0, (F.col(value) - F.col(mean)) / F.col(sd)).otherwise(F.lit(0.0))

    return (base.crossJoin(F.broadcast(stats))
            .select("name", z("_t", "mt", "st").alias("z_trips"), z("_r", "mr", "sr").alias("z_risk")))


def station_clusters(features: DataFrame, k: int = CLUSTERS, restarts: int = RESTARTS,
                     seed: int = SEED, max_iter: int = 20) -> DataFrame:
    """K-means risk archetypes: best of ``restarts`` seeded fits by within-cluster cost.

    After the best fit, assignments and centres are refined with Lloyd steps
    until every station sits with its nearest cluster mean.
    """
    n = features.count()
    if n == 0:
        return features.sparkSession.createDataFrame([], "name string, cluster int")
    # A station table is small: one partition per 100,000 stations keeps each
    # k-means pass to a handful of tasks.
    vectors = (VectorAssembler(inputCols=["z_trips", "z_risk"], outputCol="features").transform(features)
               .coalesce(max(1, math.ceil(n / 100_000))).cache())
    vectors.count()

    def fit(attempt: int):
        model = KMeans(k=k, seed=seed + attempt, maxIter=max_iter, tol=1e-9,
                       featuresCol="features", predictionCol="cluster").fit(vectors)
        return model.summary.trainingCost, attempt, model

    # The restarts are independent Spark jobs; submitting them from a few
    # threads lets them share the cluster instead of running one by one.
    with ThreadPoolExecutor(max_workers=min(restarts, 4)) as pool:
        fits = list(pool.map(fit, range(restarts)))
    best = min(fits, key=lambda f: (f[0], f[1]))
    best = (best[0], best[2])
    assigned = best[1].transform(vectors).select("name", "z_trips", "z_risk", F.col("cluster").cast("int"))
    refined = lloyd_refine(assigned).select("name", "cluster")
    vectors.unpersist()
    return refined


def lloyd_refine(assigned: DataFrame) -> DataFrame:
    """Move each point to its nearest cluster mean until assignments settle.

    Each round is checkpointed to the shared checkpoint folder, so the plan
    does not grow with the number of rounds.
    """
    checkpoint_dir(assigned.sparkSession)
    while True:  # every move lowers the total distance, so this ends
        centres = assigned.groupBy("cluster").agg(F.avg("z_trips").alias("ct"), F.avg("z_risk").alias("cr"))
        dist = (F.col("z_trips") - F.col("ct")) ** 2 + (F.col("z_risk") - F.col("cr")) ** 2
        # Centres are at most k rows.
        scored = assigned.drop("cluster").crossJoin(F.broadcast(centres)).withColumn("_d", dist)
        nearest = Window.partitionBy("name").orderBy("_d", "cluster")
        moved = (scored.withColumn("_rank", F.row_number().over(nearest)).where(F.col("_rank") == 1)
                 .select("name", "z_trips", "z_risk", "cluster")).checkpoint()
        changed = (moved.join(assigned.select("name", F.col("cluster").alias("_old")), "name")
                   .where(F.col("cluster") != F.col("_old")).count())
        assigned = moved
        if changed == 0:
            break
    return assigned


def risk_tiers(index: DataFrame, clusters: DataFrame) -> DataFrame:
    """Name clusters as tiers by mean unscaled risk index, Tier 1 the safest."""
    joined = index.join(clusters, "name", "inner")
    means = joined.groupBy("cluster").agg(F.avg("risk_index").alias("_mean"))
    # At most k rows: rank them directly.
    order = Window.orderBy(F.col("_mean").asc_nulls_first(), "cluster")
    tiers = means.select("cluster", F.concat(F.lit("Tier "), F.row_number().over(order).cast("string"))
                         .alias("insurance_tier"))
    return joined.join(F.broadcast(tiers), "cluster").select(*TIER_COLUMNS)


def station_index_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Stations whose risk index or tier differs between two tier tables, or that only one has."""
    columns = ("trip_count", "risk_index", "insurance_tier")
    sides = [tiers.select("name", *[F.col(c).alias(f"{c}_{side}") for c in columns], F.lit(True).alias(side))
             for side, tiers in (("before", before), ("after", after))]
    same = F.lit(True)
    for column in ("before", "after"):
        same = same & F.col(column).isNotNull()
    for column in ("risk_index", "insurance_tier"):
        same = same & F.col(f"{column}_before").eqNullSafe(F.col(f"{column}_after"))
    return (sides[0].join(sides[1], "name", "full").where(~same)
            .select("name", "trip_count_before", "trip_count_after", "risk_index_before", "risk_index_after",
                    (F.col("risk_index_after") - F.col("risk_index_before")).alias("index_change"),
                    "insurance_tier_before", "insurance_tier_after"))


def liability_watchlist(tiers: DataFrame, top_n: int = 10, injury_cost: int = INJURY_COST,
                        death_cost: int = DEATH_COST) -> DataFrame:
    """Stations with the highest estimated cyclist liability."""
    liability = (F.coalesce(F.col("injuries"), F.lit(0)) * F.lit(injury_cost)
                 + F.coalesce(F.col("deaths"), F.lit(0)) * F.lit(death_cost)).cast("bigint")
    return (tiers.withColumn("est_liability", liability)
            .orderBy(F.col("est_liability").desc(), "name").limit(top_n))


def crash_volume_fit(index: DataFrame, tolerance: float = 1e-12) -> tuple[float | None, float | None, Column]:
    """Fit crash_count ~ Poisson(exp(a + b * ln(trip_count))): ``a``, ``b`` and the fitted mean.

    For any b the best a makes the fitted means add up to the collisions, so only
    b is searched, by Newton steps inside a shrinking bracket; each step is one
    aggregate over the stations.  Where the likelihood has no highest point, a and
    b are None and the mean is the limit that it approaches.
    """
    x, y = F.ln("trip_count"), F.col("crash_count")
    s = index.agg(F.sum(y).alias("y"), F.sum(y * x).alias("xy"), F.min(x).alias("low"), F.max(x).alias("high"),
                  F.min("trip_count").alias("least"), F.max("trip_count").alias("most"), F.avg(y).alias("mean"),
                  F.min(F.when(y > 0, F.col("trip_count"))).alias("first"), F.max(F.when(y > 0, F.col("trip_count"))).alias("last")).first()
    if not s["y"]:
        return None, None, F.lit(0.0)
    if s["least"] == s["most"]:
        return math.log(s["mean"]), 0.0, F.lit(float(s["mean"]))
    if s["first"] == s["last"] and s["first"] in (s["least"], s["most"]):  # all collisions at one end of the volumes
        at_end = F.col("trip_count") == s["first"]
        return None, None, F.when(at_end, F.lit(float(index.where(at_end).agg(F.avg(y)).first()[0]))).otherwise(0.0)
    centre, b, below, above = s["xy"] / s["y"], 0.0, -math.inf, math.inf
    while True:
        end = s["high"] if b > 0 else s["low"]  # keeps the weights at 1 or less
        weight = F.exp(b * (x - end))
        w = index.agg(F.sum(weight).alias("w"), F.sum(weight * (x - centre)).alias("off"), F.sum(weight * (x - centre) ** 2).alias("square")).first()
        off = w["off"] / w["w"]
        below, above = (b, above) if off < 0 else (below, b)
        step = -off / max(w["square"] / w["w"] - off * off, 1e-9)
        following = b + max(-8.0, min(8.0, step))
        if not below < following < above and math.isfinite(below + above):
            following = (below + above) / 2
        if abs(off) <= tolerance or following in (b, below, above):
            a = math.log(s["y"] / w["w"]) - b * end
            return a, b, F.lit(s["y"] / w["w"]) * weight
        b = following


def station_crash_model(index: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collisions near each station against those that its trips let expect; and the coefficients."""
    checkpoint_dir(index.sparkSession)
    counts = index.select("name", "trip_count", "crash_count").checkpoint()
    a, b, expected = crash_volume_fit(counts)
    ratio = F.try_divide(F.col("crash_count").cast("double"), F.col("expected_crashes"))
    return (counts.withColumn("expected_crashes", expected).withColumn("crash_ratio", ratio),
            index.sparkSession.createDataFrame([(a, b)], "a double, b double"))


def high_risk_features(index: DataFrame) -> DataFrame:
    """Classifier inputs per station with a borough; label = risk above the median."""
    with_borough = index.where(F.col("borough").isNotNull())
    median = with_borough.agg(F.median("risk_index").alias("_median"))
    label = F.when(F.col("risk_index") > F.col("_median"), 1).otherwise(0).cast("int")
    return (with_borough.crossJoin(F.broadcast(median))
            .select("name", "trip_count", "borough", borough_code(F.col("borough")).alias("b_code"),
                    "risk_index", label.alias("is_high_risk")))


def train_test_split(features: DataFrame, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Exactly ceil(test_share * n) stations as ``test``, chosen by name and seed.

    Each station draws a uniform number from its name and the seed; the test
    set is the stations with the smallest draws.  The cut-off draw is found by
    distributed rank selection, so no task ranks the whole table.
    """
    draw = key_uniform(["name"], seed)
    drawn = stored(features.select("name", draw.alias("_u")))
    n = drawn.count()
    n_test = math.ceil(test_share * n)
    if n_test == 0:
        return drawn.select("name", F.lit("train").alias("split"))
    values = drawn.select(F.lit("all").alias("g"), F.col("_u").alias("v"))
    cut = order_statistics(values, {"all": [n_test - 1]})[("all", n_test - 1)]
    below = drawn.where(F.col("_u") < cut).count()
    # Stations drawing exactly the cut-off value (almost never more than one)
    # are taken in name order.
    ties = (drawn.where(F.col("_u") == cut).orderBy("name").limit(n_test - below)
            .select("name", F.lit(True).alias("_tie")))
    marked = drawn.join(F.broadcast(ties), "name", "left")
    test = (F.col("_u") < cut) | F.coalesce(F.col("_tie"), F.lit(False))
    return marked.select("name", F.when(test, "test").otherwise("train").alias("split"))


def risk_classifier(features: DataFrame, split: DataFrame, trees: int = TREES, seed: int = SEED) -> DataFrame:
    """Random forest on trip volume and borough code, applied to the test stations."""
    data = features.join(split, "name")
    empty = features.sparkSession.createDataFrame([], "name string, is_high_risk int, prediction int")
    if data.select("is_high_risk").distinct().count() < 2:
        return empty
    assembled = VectorAssembler(inputCols=["trip_count", "b_code"], outputCol="features").transform(
        data.withColumn("trip_count", F.col("trip_count").cast("double"))
        .withColumn("b_code", F.col("b_code").cast("double"))
        .withColumn("label", F.col("is_high_risk").cast("double")))
    train = assembled.where(F.col("split") == "train")
    test = assembled.where(F.col("split") == "test")
    n_train = train.count()
    if n_train == 0:
        return empty
    # The station table is small: one partition per 100,000 stations keeps
    # each tree-growing pass to a handful of tasks.
    train = train.coalesce(max(1, math.ceil(n_train / 100_000))).cache()
    # A bin for each volume lets trees split between any two; with the square
    # root of the rows as well, no row is left out when the bins are drawn up.
    volumes = train.select("trip_count").distinct().count()
    bins = max(2, volumes, math.ceil(math.sqrt(n_train)))
    model = RandomForestClassifier(numTrees=trees, maxDepth=MAX_TREE_DEPTH, maxBins=bins, seed=seed,
                                   featuresCol="features", labelCol="label").fit(train)
    train.unpersist()
    return (model.transform(test)
            .select("name", "is_high_risk", F.col("prediction").cast("int").alias("prediction"))
            .orderBy("name"))


def classification_report(predictions: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    y, p = F.col("is_high_risk"), F.col("prediction")
    stats = predictions.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(y == p).alias("correct"),
        *[F.count_if((y == c) & (p == c)).alias(f"tp{c}") for c in (0, 1)],
        *[F.count_if(p == c).alias(f"pp{c}") for c in (0, 1)],
        *[F.count_if(y == c).alias(f"ap{c}") for c in (0, 1)])

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    cols = []
    for c in (0, 1):
        prec, rec = ratio(f"tp{c}", f"pp{c}"), ratio(f"tp{c}", f"ap{c}")
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        cols += [prec.alias(f"p{c}"), rec.alias(f"r{c}"), f1.alias(f"f{c}")]
    wide = stats.select("*", *cols).where(F.col("n") > 0)
    acc = F.col("correct") / F.col("n")

    def row(label, prec, rec, f1, support):
        return F.struct(F.lit(label).alias("label"), prec.alias("precision"), rec.alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    w0, w1 = F.col("ap0") / F.col("n"), F.col("ap1") / F.col("n")
    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("ap0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("ap1")),
        row("accuracy", acc, acc, acc, F.col("n")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("n")),
        row("weighted avg", w0 * F.col("p0") + w1 * F.col("p1"), w0 * F.col("r0") + w1 * F.col("r1"),
            w0 * F.col("f0") + w1 * F.col("f1"), F.col("n")))
    return wide.select(F.explode(rows).alias("r")).select("r.*")


# ---------------------------------------------------------------- jobs

def _index(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored(stations.run_station_safety_index_unstored(spark, data_dir))


def run_station_feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_feature_scaling(_index(spark, data_dir))


def run_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_clusters(station_feature_scaling(_index(spark, data_dir)))


def _tiers(index: DataFrame) -> DataFrame:
    return risk_tiers(index, station_clusters(station_feature_scaling(index)))


def run_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tiers(_index(spark, data_dir))


def run_station_index_changes(spark: SparkSession, data_dir: str, cutoff: str = "2023-01-01") -> DataFrame:
    """Store the station index and tiers as of a date and as of now, and compare the two tables."""
    trips, crashes = inputs.nyc_trips(spark, data_dir), inputs.collisions(spark, data_dir)
    folder = job_dir(spark, "station_index_changes")
    runs = {"before": (trips.where(F.col("started_at") < F.lit(cutoff).cast("timestamp_ntz")),
                       crashes.where(F.col("crash_date") < F.lit(cutoff).cast("date"))), "after": (trips, crashes)}
    tiers = []
    for name, (some_trips, some_crashes) in runs.items():
        index = stations.store_station_index(stations.station_safety_index(some_trips, some_crashes), f"{folder}/{name}/index")
        _tiers(index).write.mode("overwrite").parquet(f"{folder}/{name}/tiers")
        tiers.append(spark.read.parquet(f"{folder}/{name}/tiers"))
    return station_index_changes(*tiers)


def run_liability_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watchlist, also written as an ordered CSV report."""
    watch = stored(liability_watchlist(_tiers(_index(spark, data_dir)))).orderBy(F.col("est_liability").desc(), "name")
    folder = job_dir(spark, "liability_watchlist")
    route_plans.write_report_csv(watch, f"{folder}/watchlist_csv", [F.col("est_liability").desc(), "name"])
    return watch


def run_station_crash_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against expected collisions per station; the coefficients are stored beside the job's tables."""
    model, coefficients = station_crash_model(stations.run_station_safety_index_unstored(spark, data_dir))
    coefficients.write.mode("overwrite").parquet(job_dir(spark, "station_crash_model") + "/coefficients")
    return model


def run_high_risk_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return high_risk_features(_index(spark, data_dir))


def run_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_test_split(high_risk_features(_index(spark, data_dir)))


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = stored(high_risk_features(_index(spark, data_dir)))
    return risk_classifier(feats, train_test_split(feats))


def run_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _predictions(spark, data_dir)


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return classification_report(_predictions(spark, data_dir))
