"""Next-close model: training rows, scaling, a seeded split, an MLlib random forest,
hold-out errors and a recursive multi-step forecast.

Scaling statistics are one global aggregate (seven means and deviations), the
only values brought to the driver.  The forest is fitted by MLlib on the
executors.  The forecast keeps one state row per symbol (its last 200 closes
and the current features) and advances all symbols in one pass with the fitted trees broadcast as
numpy node arrays (see :mod:`marketops.operators.forest_eval`).
"""

from __future__ import annotations

import sys
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketops.operators.series import KEY, TIME, series_window, weekdays_after, with_averages_by_parts, \
    with_moving_averages, with_next_close
from marketops.operators.forest_eval import forest_arrays, predict_forest
from marketops.session import scratch_path

try:
    from pyspark import cloudpickle
except ImportError:
    cloudpickle = None

if cloudpickle is not None:
    # The per-batch forecast function and its helpers are shipped to the Python
    # workers by value, so executors need only numpy and pandas.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["open", "high", "low", "close", "volume", "sma50", "sma200"]
SCALED = [f"z_{c}" for c in FEATURES]
LONG_WINDOW = 200
SHORT_WINDOW = 50
#: Training rows for which a task of the fit is worth its split statistics, and the most that one task takes.
LEAST_ROWS, MOST_ROWS = 10_000, 1_000_000


def training_set(series: DataFrame, averages=with_moving_averages) -> DataFrame:
    """Bars with all seven features and the next bar's close as ``label``.

    Where only a model reads the rows, ``averages`` can be the faster :func:`with_averages_by_parts`.
    """
    df = with_next_close(averages(series, (SHORT_WINDOW, LONG_WINDOW)), "label")
    complete = F.lit(True)
    for c in FEATURES + ["label"]:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete).select(KEY, TIME, *FEATURES, "label")


def scale_stats(rows: DataFrame, cols=FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each column over ``rows`` (one small aggregate)."""
    agg = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    return {c: (agg[f"m_{c}"], agg[f"s_{c}"]) for c in cols}


def scaled(c: str, stats: dict[str, tuple[float, float]]) -> Column:
    mean, sd = stats[c]
    if mean is None:
        return F.lit(None).cast("double")
    if not sd:
        return F.lit(0.0)
    return (F.col(c) - F.lit(mean)) / F.lit(sd)


def standardize(df: DataFrame, stats: dict[str, tuple[float, float]], cols=FEATURES) -> DataFrame:
    """``z_c = (c - mean) / population deviation``; a constant column becomes 0."""
    return df.withColumns({f"z_{c}": scaled(c, stats) for c in cols})


def split(rows: DataFrame, test_fraction: float = 0.2, seed: int = 42, by: str = "random") -> DataFrame:
    """Add ``is_test``: per symbol, ceil(fraction x rows) rows go to the test set.

    ``by="random"`` picks them pseudo-randomly: the order is a hash of
    (symbol, ts, seed), so the split depends only on the data and the seed,
    not on partitioning or row order.  ``by="time"`` takes each symbol's
    latest rows, so no test row precedes a training row.
    """
    if by == "random":
        order = [F.xxhash64(F.col(KEY), F.col(TIME), F.lit(seed)), F.col(TIME)]
    elif by == "time":
        order = [F.col(TIME).desc()]
    else:
        raise ValueError("by must be 'random' or 'time'")
    w = Window.partitionBy(KEY).orderBy(*order)
    n = F.count("*").over(Window.partitionBy(KEY))
    return (rows.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
            .withColumn("is_test", F.col("_rn") <= F.ceil(F.col("_n") * F.lit(test_fraction)))
            .drop("_rn", "_n"))


def assemble(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=SCALED, outputCol="features").transform(df)


def _memory_mb(text: str) -> float:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return float(text[:-1]) * units[text[-1]]
    return float(text) / (1024 * 1024)


def histogram_budget_mb(spark) -> int:
    """Split-statistics memory per tree-building task, sized from the executor heap and cores.

    MLlib gives every concurrent task this much for its split histograms; a
    quarter of the heap share of one core keeps the fit clear of the heap limit
    (in local mode all tasks share the one JVM).
    """
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        heap_mb = sc._jvm.java.lang.Runtime.getRuntime().maxMemory() / (1024 * 1024)
        cores = max(1, sc.defaultParallelism)
    else:
        heap_mb = _memory_mb(spark.conf.get("spark.executor.memory", "1g"))
        cores = max(1, int(spark.conf.get("spark.executor.cores", "1")))
    return int(max(16, min(256, heap_mb * 0.25 / cores)))


def training_order(train: DataFrame) -> DataFrame:
    """The training rows in as many partitions as there are cores, each in order of close.

    Every partition adds its own split statistics of all nodes to the fit, so
    their number follows the cores and only for very large tables the rows.
    Rows with similar prices mostly fall into the same nodes and bins, so in
    this order a task keeps working on the same statistics.
    """
    n, cores = train.count(), train.sparkSession.sparkContext.defaultParallelism
    parts = max(1, min(cores, n // LEAST_ROWS), -(-n // MOST_ROWS))
    return train.repartition(parts, KEY, TIME).sortWithinPartitions("close", KEY, TIME)


def fit_forest(train: DataFrame, trees: int = 100, seed: int = 42, max_depth: int = 8,
               max_bins: int = 128) -> RandomForestRegressionModel:
    """Random-forest regression of ``label`` on the scaled features; bootstrap, all features per split.

    Each row's place in every tree is kept between the passes, so a pass does
    not walk all trees from their roots again.  The trees are the same.
    """
    forest = RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=trees, seed=seed,
                                   bootstrap=True, featureSubsetStrategy="all", maxDepth=max_depth,
                                   maxBins=max_bins, subsamplingRate=1.0, cacheNodeIds=True,
                                   maxMemoryInMB=histogram_budget_mb(train.sparkSession))
    return forest.fit(assemble(training_order(train)))


def predict(model: RandomForestRegressionModel, rows: DataFrame) -> DataFrame:
    return model.transform(assemble(rows)).drop("features")


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Mean absolute error and root mean squared error."""
    e = F.col(prediction) - F.col(label)
    return pred.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


def forecast_state(series: DataFrame) -> DataFrame:
    """One row per symbol whose last bar has all features: its last 200 closes and features."""
    last_first = Window.partitionBy(KEY).orderBy(F.col(TIME).desc())
    recent = series.withColumn("_back", F.row_number().over(last_first)).where(F.col("_back") <= LONG_WINDOW)
    # The averages of the last bar need no earlier bars than these.
    state = with_moving_averages(recent, (SHORT_WINDOW, LONG_WINDOW)).groupBy(KEY).agg(
        F.transform(F.sort_array(F.collect_list(F.struct(TIME, "close"))), lambda s: s["close"]).alias("closes"),
        F.max_by(F.struct(TIME, *FEATURES), TIME).alias("_last"))
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(f"_last.{c}").isNotNull()
    return state.where(complete).select(
        KEY, F.col(f"_last.{TIME}").alias("anchor"), "closes",
        *[F.col(f"_last.{c}").alias(c) for c in FEATURES],
        F.array().cast("array<double>").alias("preds"))


def labelled_state(series: DataFrame) -> DataFrame:
    """One row per symbol with a labelled row: the day and the features of its last one."""
    last = training_set(series, with_averages_by_parts).groupBy(KEY).agg(F.max_by(F.struct(TIME, *FEATURES), TIME).alias("_last"))
    return last.select(KEY, F.col(f"_last.{TIME}").alias("anchor"), F.array("_last.close").alias("closes"),
                       *[F.col(f"_last.{c}").alias(c) for c in FEATURES])


def recursive_forecast(model: RandomForestRegressionModel, stats: dict[str, tuple[float, float]],
                       series: DataFrame, steps: int = 30, mode: str = "rebuild",
                       arrays: dict | None = None) -> DataFrame:
    """Predict the next close, append it as a bar (open = high = low = close = prediction,
    volume carried over), recompute the two averages from the last closes, and repeat.

    ``mode="rotate"`` instead shifts the seven feature values left by one and
    puts the prediction last (a feature-rotation update, kept for comparison).
    It starts from each symbol's last labelled row, not from its last bar.

    All steps of all symbols run in one ``mapInPandas`` pass: each task holds
    the broadcast node arrays of the forest and advances the state rows of its
    Arrow batches together, one vectorized prediction per step.  Returns one
    row per (symbol, step) with the step's weekday and predicted close.
    """
    if mode not in ("rebuild", "rotate"):
        raise ValueError("mode must be 'rebuild' or 'rotate'")
    spark = series.sparkSession
    if arrays is None:
        arrays = forest_arrays(spark, model, scratch_path(spark, "forest-nodes"))
    shared = spark.sparkContext.broadcast(arrays)
    means = np.array([stats[c][0] for c in FEATURES], dtype="float64")
    sds = np.array([stats[c][1] or 0.0 for c in FEATURES], dtype="float64")

    def advance(batches):
        forest = shared.value
        for pdf in batches:
            if pdf.empty:
                continue
            closes = np.vstack(pdf["closes"].to_numpy()).astype("float64")
            current = pdf[FEATURES].to_numpy(dtype="float64")
            preds = np.empty((len(pdf), steps))
            for step in range(steps):
                with np.errstate(divide="ignore", invalid="ignore"):
                    z = np.where(sds > 0, (current - means) / np.where(sds > 0, sds, 1.0), 0.0)
                p = predict_forest(forest, z)
                preds[:, step] = p
                current = next_features(current, closes, p, mode)
                closes = np.concatenate([closes[:, 1:], p[:, None]], axis=1)
            yield pd.DataFrame({KEY: pdf[KEY], "anchor": pdf["anchor"], "preds": list(preds)})

    state = labelled_state(series) if mode == "rotate" else forecast_state(series)
    out = state.mapInPandas(advance, schema=f"{KEY} string, anchor date, preds array<double>")
    days = weekdays_after(F.col("anchor"), steps)
    return out.select(KEY, F.inline(F.arrays_zip(F.sequence(F.lit(1), F.lit(steps)).alias("step"),
                                                 days.alias(TIME), F.col("preds").alias("predicted_close"))))


def next_features(current: np.ndarray, closes: np.ndarray, pred: np.ndarray, mode: str = "rebuild") -> np.ndarray:
    """Features of the next step from the current ones, the last closes and the prediction."""
    if mode == "rotate":
        return np.concatenate([current[:, 1:], pred[:, None]], axis=1)
    window = np.concatenate([closes[:, 1:], pred[:, None]], axis=1)
    return np.column_stack([pred, pred, pred, pred, current[:, 4], window[:, -SHORT_WINDOW:].mean(axis=1),
                            window.mean(axis=1)])


def naive_forecast_metrics(series: DataFrame) -> DataFrame:
    """Errors of predicting each next close with today's close, per symbol."""
    nxt = F.lead("close").over(series_window())
    df = series.withColumn("_next", nxt)
    e = F.when(F.col("close").isNotNull() & F.col("_next").isNotNull(), F.col("_next") - F.col("close"))
    return (df.groupBy(KEY).agg(F.count(e).alias("n"), F.avg(F.abs(e)).alias("mae"),
                                F.avg(e * e).alias("_mse"))
            .select(KEY, "n", "mae", F.sqrt("_mse").alias("rmse")))


def year_forecast_errors(rows: DataFrame, year: int, fit=fit_forest) -> tuple:
    """Errors of a forest fitted on the labelled rows before ``year`` over the rows of that year.

    Scaling, too, knows only the earlier rows.  Returns year, training rows, test rows, mae and rmse of the
    forest, and mae and rmse of taking the row's own close.
    """
    train, test = rows.where(F.year(TIME) < year), rows.where(F.year(TIME) == year)
    stats = scale_stats(train)
    scored = predict(fit(standardize(train, stats)), standardize(test, stats))
    found, naive = F.col("prediction") - F.col("label"), F.col("close") - F.col("label")
    errors = scored.agg(F.count("*"), *[f for e in (found, naive) for f in (F.avg(F.abs(e)), F.sqrt(F.avg(e * e)))]).first()
    return year, train.count(), *errors


def walk_forward(rows: DataFrame, fit=fit_forest, parallelism: int = 4) -> list[tuple]:
    """:func:`year_forecast_errors` of every year that has labelled rows in an earlier one.

    The fits are independent, so a few of them run side by side.
    """
    years = sorted(r[0] for r in rows.select(F.year(TIME)).distinct().collect())  # one value for each year
    with ThreadPool(parallelism) as pool:
        return pool.map(lambda year: year_forecast_errors(rows, year, fit), years[1:])
