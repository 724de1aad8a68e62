"""Jobs over made-up data folders, worked out by hand."""

import pytest
from tidemark.plans import catalog
from tidemark.sources.tables import BarTableError

from tests.helpers import bars_df, hourly


def stored(spark, folder, rows):
    bars_df(spark, rows).write.mode("overwrite").parquet(f"{folder}/bars.parquet")
    return folder


def test_readiness_counts(spark, scratch_dir):
    rows = hourly("AAA", range(10, 20)) + hourly("BBB", [5, 0, 6]) + hourly("SPY", [400, 401]) + hourly("CCC", [7], volume=None)
    r = catalog.readiness_report_job(spark, stored(spark, scratch_dir, rows)).first()
    # AAA gives 9 labelled rows; BBB one, as the bar after a close of 0 can't be compared with it.
    assert (r["rows"], r["symbols"], r["clean_rows"]) == (16, 4, 15)
    assert (r["training_rows"], r["vocabulary"], r["num_features"]) == (10, 2, 61)
    assert r["ready_to_train"] and r["ready_to_score"]
    few = catalog.readiness_report_job(spark, stored(spark, f"{scratch_dir}/few", hourly("SPY", [400, 401]))).first()
    assert few["rows"] == 2 and few["training_rows"] == 0 and not few["ready_to_train"] and not few["ready_to_score"]
    for folder in (stored(spark, f"{scratch_dir}/none", []), f"{scratch_dir}/absent"):
        none = catalog.readiness_report_job(spark, folder).first()
        assert none["rows"] == 0 and none["vocabulary"] == 0 and not none["ready_to_train"] and not none["ready_to_score"]


def test_dependent_jobs_stop_at_an_unusable_table(spark, scratch_dir):
    with pytest.raises(BarTableError):
        catalog.clean_bars_job(spark, f"{scratch_dir}/absent")
    with pytest.raises(BarTableError):
        catalog.train_forecaster_job(spark, stored(spark, f"{scratch_dir}/none", []))
    bars_df(spark, hourly("AAA", [1])).drop("close").write.parquet(f"{scratch_dir}/part/bars.parquet")
    with pytest.raises(BarTableError, match="close"):
        catalog.clean_bars_job(spark, f"{scratch_dir}/part")


def test_a_changed_file_makes_the_stored_model_invalid(spark, scratch_dir):
    before = catalog.model_path(spark, stored(spark, scratch_dir, hourly("AAA", [1, 2])))
    assert catalog.model_path(spark, scratch_dir) == before
    bars_df(spark, hourly("BBB", [3])).write.parquet(f"{scratch_dir}/bars.parquet/day=2")
    assert catalog.model_path(spark, scratch_dir) != before
