import pytest

from labourscope.cli import discover_jobs

# These jobs emit one row per target column, even if no input file contains that column.
EMPTY_INPUT_ROW_COUNTS = {"header_drift": 84 + 105, "coercion_losses": 79 + 99}


@pytest.mark.parametrize("name", discover_jobs())
def test_every_job_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_jobs()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
