"""What jobs write besides the rows they return."""

import numpy as np
import pytest

from ticksmith.functions.frame_kernel import frame_indicators
from ticksmith.operators import model as mdl
from ticksmith.plans import model_jobs


def test_each_fit_saves_a_version_and_scoring_loads_the_newest(spark, data_root, tmp_path):
    for _ in range(2):
        assert model_jobs.fit_reconstructor(spark, f"{data_root}/sf0.01", model_path=str(tmp_path)).count() == 1
    models = spark.read.parquet(f"{tmp_path}/models")
    assert sorted(r.version for r in models.collect()) == [1, 2]
    newest = models.where("version = 2").first()
    model, scaler = mdl.load_latest(spark, f"{tmp_path}/models", f"{tmp_path}/scalers", "EURUSD")
    assert np.array_equal(model["mean"], newest["mean"]) and scaler


def test_examples_are_written_for_each_split(spark, data_root, tmp_path):
    out = f"{tmp_path}/examples"
    returned = model_jobs.window_examples(spark, f"{data_root}/sf0.01", output_path=out)
    splits = {r.split for r in returned.select("split").distinct().collect()}
    assert splits and {p.name for p in (tmp_path / "examples").glob("split=*")} == {f"split={s}" for s in splits}


def test_average_forgets_a_large_close_before_the_frame():
    k, last = np.array([0, 1, 100, 101]), np.array([1e9, np.nan, 1.1, 1.3])
    found = frame_indicators(k, last, last, np.ones(4), 5, 0.5, 2.0)["EXPONENTIAL_MOVING_AVERAGE"]
    assert found[2] == pytest.approx(1.1, abs=1e-15)
    assert found[3] == pytest.approx((1.3 + 0.5 * 1.1) / 1.5, abs=1e-15)
