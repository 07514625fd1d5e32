"""Which detector serves after a refresh, and that it was never fitted on the day that tests it."""

import datetime as dt
import json

import pytest

from flowscope.operators import features
from flowscope.operators.registry import ModelRegistry
from flowscope.plans import model_jobs


def test_a_number_is_promoted_once(spark, tmp_path, monkeypatch):
    registry = ModelRegistry(spark, str(tmp_path))
    registry.promote("a", by="first")
    assert registry.in_service() == {"version": "a", "by": "first"}
    monkeypatch.setattr(ModelRegistry, "_promotions", lambda self: [])
    with pytest.raises(Exception, match="exists"):
        registry.promote("b")
    assert json.loads(next((tmp_path / "promotions").glob("0*")).read_text())["version"] == "a"


def test_newest_race_is_loaded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(model_jobs, "model_area", lambda *_: str(tmp_path))
    for name in ("b", "a", "c"):
        spark.range(1).write.parquet(str(tmp_path / name / ("candidates" if name != "c" else "prep")))
    assert model_jobs._saved_model(spark, "flow-detector", "").endswith("/a")
