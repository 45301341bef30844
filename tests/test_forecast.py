"""Model jobs: fixed split sizes, sane hold-out errors, a well-formed forecast."""

import math

import numpy as np
from pyspark.sql import functions as F

from marketops.operators import forecast as fc
from marketops.plans import market
from tests.conftest import data_dir

SCALE = "sf0.01"


def test_next_features_append_or_rotate():
    current, closes = np.arange(7.0)[None, :], np.arange(1.0, 201.0)[None, :]
    rebuilt = fc.next_features(current, closes, np.array([999.0]))[0]
    assert list(rebuilt) == [999.0] * 4 + [4.0, (sum(range(152, 201)) + 999) / 50, (sum(range(2, 201)) + 999) / 200]
    assert list(fc.next_features(current, closes, np.array([999.0]), "rotate")[0]) == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 999.0]


def test_walk_forward_fits_on_earlier_years_only(spark):
    rows = fc.training_set(market.series_table(spark, data_dir("sf0.001"))).cache()
    seen = []

    class Mean:
        """Stands in for the forest: predicts the mean label of its training rows."""

        def __init__(self, train):
            self.latest, self.mean = train.agg(F.max("ts"), F.avg("label")).first()
            seen.append((self.latest.year, train.agg(*[F.avg(c) for c in fc.SCALED]).first()))

        def transform(self, test):
            return test.withColumn("prediction", F.lit(self.mean))

    found = fc.walk_forward(rows, Mean, parallelism=1)
    table = rows.toPandas()
    table["year"] = [t.year for t in table["ts"]]
    years = sorted(set(table["year"]))
    assert [f[0] for f in found] == years[1:] and [s[0] for s in seen] == years[:-1]
    assert all(abs(mean) < 1e-9 for _, means in seen for mean in means)
    for year, n_train, n_test, mae, rmse, naive_mae, naive_rmse in found:
        train, test = table[table["year"] < year], table[table["year"] == year]
        error, naive = test["label"] - train["label"].mean(), test["label"] - test["close"]
        want = (len(train), len(test), error.abs().mean(), (error ** 2).mean() ** 0.5, naive.abs().mean(), (naive ** 2).mean() ** 0.5)
        assert np.allclose((n_train, n_test, mae, rmse, naive_mae, naive_rmse), want)


def test_forecast_reads_only_the_bars_of_its_long_average(spark):
    series = market.series_table(spark, data_dir("sf0.001"))
    plan = fc.forecast_state(series)._jdf.queryExecution().optimizedPlan().toString()
    # the cut to the last bars comes before (in the plan: below) the averages
    assert plan.index("RowFrame, -199, ") < plan.index("<= 200)")
