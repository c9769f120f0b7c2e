"""Validation jobs on tiny made-up tables with a repeated key, a NULL key, a
bad label and orphan child rows: quarantine when a folder is given, stop the
run otherwise."""

from __future__ import annotations

import os

import pytest

from riskframe.operators.integrity import DataCheckError
from riskframe.plans import profiling


@pytest.fixture()
def dirty_dir(spark, tmp_path):
    folder = str(tmp_path / "tables")
    tables = {
        "application_train": ([(1, 0), (2, 1), (2, 1), (None, 0), (5, 7)], "SK_ID_CURR long, TARGET int"),
        "application_test": ([(3,), (4,)], "SK_ID_CURR long"),
        "bureau": ([(10, 1), (11, 9)], "SK_ID_BUREAU long, SK_ID_CURR long"),
        "bureau_balance": ([(10, 0), (10, -1), (12, 0)], "SK_ID_BUREAU long, MONTHS_BALANCE int"),
        "previous_application": ([(100, 1), (101, 3)], "SK_ID_PREV long, SK_ID_CURR long"),
        "pos_cash_balance": ([(100, 1), (999, 1), (999, 1)], "SK_ID_PREV long, SK_ID_CURR long"),
        "credit_card_balance": ([(101, 3)], "SK_ID_PREV long, SK_ID_CURR long"),
        "installments_payments": ([(None, 3), (100, 1)], "SK_ID_PREV long, SK_ID_CURR long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_validation_stops_without_quarantine(spark, dirty_dir):
    with pytest.raises(DataCheckError):
        profiling.validate_source_tables(spark, dirty_dir)


def test_validation_quarantines_bad_keys(spark, dirty_dir, tmp_path):
    quarantine = str(tmp_path / "quarantine")
    report = {r["table_name"]: r for r in profiling.validate_source_tables(spark, dirty_dir, quarantine).collect()}
    train = report["application_train"]
    assert (train["rows"], train["null_key_rows"], train["dup_key_rows"], train["exact_dup_rows"],
            train["bad_label_rows"]) == (5, 1, 2, 1, 1)
    set_aside = spark.read.parquet(os.path.join(quarantine, "application_train")).collect()
    assert sorted((r["SK_ID_CURR"] is None, r["SK_ID_CURR"]) for r in set_aside) == [
        (False, 2), (False, 2), (True, None)]


def test_orphans_threshold(spark, dirty_dir, tmp_path):
    report = {r["child_table"]: r for r in profiling.orphan_keys(spark, dirty_dir).collect()}
    assert (report["pos_cash_balance"]["orphan_keys"], report["pos_cash_balance"]["orphan_rows"]) == (1, 2)
    assert report["installments_payments"]["null_key_rows"] == 1
    assert report["bureau_balance"]["orphan_keys"] == 1
    with pytest.raises(DataCheckError):
        profiling.orphan_keys(spark, dirty_dir, max_orphan_share=0.5)
    quarantine = str(tmp_path / "orphans")
    profiling.orphan_keys(spark, dirty_dir, max_orphan_share=0.5, quarantine_dir=quarantine)
    assert spark.read.parquet(os.path.join(quarantine, "pos_cash_balance")).count() == 2
