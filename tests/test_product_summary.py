import os

from bondline.plans import feature_jobs
from bondline.plans import features as fe


def test_product_summary_traces_lots_once(spark, data_dir, monkeypatch):
    calls, traced = [], fe.traced_pairs
    monkeypatch.setattr(fe, "traced_pairs", lambda *a, **k: calls.append(1) or traced(*a, **k))
    feature_jobs.product_quality_summary_job(spark, os.path.join(data_dir, "sf0.001"))
    assert len(calls) == 1
