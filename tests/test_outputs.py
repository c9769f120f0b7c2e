"""Jobs that write their result: the written files read back to the returned rows."""

from __future__ import annotations

from riskframe.plans import food, model


def test_fold_scores_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "mean_cv")
    rows = model.mean_imputer_cv(spark, small_dir, output=out).collect()
    back = spark.read.option("header", True).option("inferSchema", True).csv(out).collect()
    assert sorted(r["fold"] for r in back) == sorted(r["fold"] for r in rows) == [0, 1, 2, 3, 4, 5]


def test_choice_and_scores_written(spark, small_dir, tmp_path):
    choice = str(tmp_path / "choice")
    rows = model.imputer_choice(spark, small_dir, output=choice).collect()
    assert spark.read.option("header", True).csv(choice).count() == len(rows) == 2
    assert sum(r["best"] for r in rows) == 1
    scored = str(tmp_path / "scored")
    n = model.predict_default_test(spark, small_dir, output=scored).count()
    assert spark.read.parquet(scored).count() == n


def test_food_outputs_written(spark, small_dir, tmp_path):
    kept = str(tmp_path / "kept")
    share = food.food_range_filter_share(spark, small_dir, output=kept).first()
    assert spark.read.parquet(kept).count() == share["rows_after"]
    cleaned_csv = str(tmp_path / "cleaned")
    cleaned, report = food.clean_food_products_with_report(spark, small_dir, k=5, output=cleaned_csv)
    back = spark.read.option("header", True).csv(f"{cleaned_csv}/products")
    written = spark.read.option("header", True).csv(f"{cleaned_csv}/report").first()
    assert int(written["rows_end"]) == report.first()["rows_end"]
    assert back.columns == food.CLEAN_COLUMNS
    assert back.count() == report.first()["rows_end"]


def test_encoded_tables_written(spark, small_dir, tmp_path):
    out = str(tmp_path / "encoded")
    both = model.encode_train_test(spark, small_dir, output=out)
    train = spark.read.parquet(f"{out}/train")
    test = spark.read.parquet(f"{out}/test")
    assert "TARGET" in train.columns and "TARGET" not in test.columns
    assert train.count() + test.count() == both.count()
    assert [c for c in train.columns if c != "TARGET"] == test.columns
