"""Tests for the command-line interface."""

import pytest

from tests.support import assert_same_rows
from tonearm.cli import main
from tonearm.functions.times import utc
from tonearm.plans.social.jobs import active_exclusions


def test_lists_jobs_with_descriptions(capsys):
    main([])
    assert (
        "user_top_artists: Each user's 1000 most played artists"
        in capsys.readouterr().out
    )


def test_runs_job_with_parameters_and_saves_output(spark, data_dir, out):
    main(["active_exclusions", data_dir, "now=2020-01-01", "--save", out])
    assert_same_rows(
        spark.read.parquet(out), active_exclusions(spark, data_dir, utc(2020))
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ["no_such_job", "x"],
        ["pin_history"],
        ["pin_history", "x", "color=1"],
        ["pin_history", "x", "now"],
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments)
