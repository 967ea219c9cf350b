import datetime as dt
import random
import tempfile
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from bondline.plans import model_jobs

FEATURES = ["storage_minutes", "viscosity", "noise"]


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up feature rows: the label falls with storage time and rises with viscosity."""
    rng = np.random.default_rng(7)
    n = 400
    storage = rng.uniform(0, 20000, n)
    viscosity = rng.uniform(0, 10, n)
    noise = rng.normal(size=n)
    logit = -storage / 4000 + viscosity / 2 + 0.5
    label = (rng.uniform(size=n) < 1 / (1 + np.exp(-logit))).astype(int)
    pdf = pd.DataFrame({
        "site": ["S1"] * n,
        "bucket": [dt.datetime(2022, 1, 1) + dt.timedelta(minutes=15 * i) for i in range(n)],
        "storage_minutes": storage, "viscosity": viscosity, "noise": noise, "label": label,
    })
    return spark.createDataFrame(pdf).withColumn("bucket", F.col("bucket").cast("timestamp_ntz"))


def test_limits_by_prediction(spark):
    rows = [("test", 0, 6.0), ("test", 0, 9.0), ("test", 1, 12.0), ("test", 1, None)]
    out = model_jobs.limits_by_prediction(spark.createDataFrame(rows, "set_name string, prediction int, target double"))
    found = {(r.prediction, r.limit): (r.tests, r.at_or_below, r.share) for r in out.collect()}
    assert found[0, 7.0] == (2, 1, 0.5) and found[0, 9.0] == (2, 2, 1.0)
    assert found[1, 11.0] == (1, 0, 0.0) and found[1, 13.0] == (1, 1, 1.0)
    assert len(found) == 8


def test_jobs_share_one_saved_model(spark, sf001, monkeypatch):
    fits, fit = [], model_jobs.fit_quality_model
    monkeypatch.setattr(model_jobs, "fit_quality_model", lambda sets: fits.append(1) or fit(sets))
    report = {r.set_name: r for r in model_jobs.quality_model_report_job(spark, sf001).collect()}
    errors = model_jobs.prediction_errors_job(spark, sf001).groupBy().agg(
        F.count("*").alias("n"), F.avg((F.col("deviation") == 0).cast("double")).alias("right")).first()
    assert len(fits) <= 1
    assert errors.n == report["validation"].rows
    assert errors.right == pytest.approx(report["validation"].accuracy)
