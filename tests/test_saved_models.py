"""Fitted pipelines: written, read by another process, and compared with numpy."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskframe.operators.features import EncodingError
from riskframe.operators.stages import GapFiller, LeastSquares, TextEncoder
from riskframe.plans import model

SCHEMA = "id long, owner string, job string, income int, never double, y double"
SCORE_ELSEWHERE = """
import sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
rows = PipelineModel.load(sys.argv[1]).transform(spark.read.parquet(sys.argv[2])).orderBy("id").collect()
print("scores", *[repr(r["score"]) for r in rows])
"""


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    return [(i, rng.choice(["N", "Y"]), rng.choice(["cook", "smith", "a.b"]) if i % 7 else None,
             int(rng.integers(0, 90)) if i % 5 else None, None, float(rng.normal())) for i in range(60)]


@pytest.fixture(scope="module")
def fitted(spark, rows):
    stages = [TextEncoder(), GapFiller(["id", "y"]), LeastSquares("y", ["id"])]
    return Pipeline(stages=stages).fit(spark.createDataFrame(rows, SCHEMA))


def test_scores_match_numpy_and_survive_saving(spark, rows, fitted, tmp_path):
    jobs = ["a.b", "cook", "smith"]
    income = np.median([r[3] for r in rows if r[3] is not None])
    x = np.array([[1, r[1] == "Y", *[r[2] == j for j in jobs], income if r[3] is None else r[3]] for r in rows], float)
    want = x @ np.linalg.lstsq(x, np.array([r[5] for r in rows]), rcond=None)[0]
    df = spark.createDataFrame(rows, SCHEMA)
    here = [r["score"] for r in fitted.transform(df).orderBy("id").collect()]
    assert here == pytest.approx(want, abs=1e-9)

    fitted.save(str(tmp_path / "model"))
    df.write.parquet(str(tmp_path / "rows"))
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", SCORE_ELSEWHERE, str(tmp_path / "model"), str(tmp_path / "rows")],
                          capture_output=True, text=True, timeout=300, env={**os.environ, "PYTHONPATH": root})
    printed = [line for line in done.stdout.splitlines() if line.startswith("scores")]
    assert printed, done.stderr
    assert [float(v) for v in printed[0].split()[1:]] == here


def test_new_values(spark, fitted):
    """A new value fails where texts have codes, and belongs to no indicator elsewhere."""
    with pytest.raises(EncodingError):
        fitted.transform(spark.createDataFrame([(1, "maybe", "cook", 1, None, 0.0)], SCHEMA))
    unknown, missing = fitted.transform(spark.createDataFrame(
        [(1, "N", "pilot", 1, None, 0.0), (2, "N", None, 1, None, 0.0)], SCHEMA)).orderBy("id").collect()
    assert unknown["score"] == missing["score"]


def test_unknown_rule():
    with pytest.raises(ValueError):
        GapFiller(rule="mode")


def test_saved_default_model_scores_all_test_clients(spark, small_dir, tmp_path):
    path = model.save_default_model(spark, small_dir, str(tmp_path / "model"))
    scores = {r["SK_ID_CURR"]: r["score"] for r in model.score_new_applications(spark, small_dir, path).collect()}
    test = spark.read.parquet(f"{small_dir}/application_test.parquet")
    assert set(scores) == {r["SK_ID_CURR"] for r in test.select("SK_ID_CURR").collect()}
    assert None not in scores.values()
    assert len(PipelineModel.load(path).stages) == 3
