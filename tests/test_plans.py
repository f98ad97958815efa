"""Physical plan shape of the preprocessing job."""

from contrail.operators.tracks import clip_vertical_rate, hard_filter, segment_tracks
from contrail.plans.preprocess import FEATURE_INPUT, training_windows
from contrail.sources.states import read_states
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def both_plans(spark) -> list[str]:
    """Of cutting the segments, which ends in a checkpoint, and of the rest."""
    states = read_states(spark, f"{data_dir('sf0.001')}/positions.parquet")
    segments = segment_tracks(clip_vertical_rate(hard_filter(states)).select(*FEATURE_INPUT))
    return [plan_text(segments), plan_text(training_windows(states))]


def test_windows_run_without_python_and_push_filters(spark):
    segments, windows = both_plans(spark)
    for text in (segments, windows):
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "PushedFilters" in segments and "velocity" in segments.split("PushedFilters")[1][:300]


def test_the_state_table_is_scanned_twice(spark):
    segments, windows = both_plans(spark)
    assert segments.count("FileScan parquet") == 2 and "FileScan" not in windows


def test_no_unpartitioned_window_over_rows(spark):
    assert not any("SinglePartition" in text for text in both_plans(spark))
