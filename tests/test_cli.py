import pytest
from pyspark.sql import functions as F

from stayrank.cli import main
from stayrank.plans import logs_sql
from stayrank.plans.registry import all_jobs
from stayrank.plans.settings import CITY, END, START
from tests.helpers import assert_matches_sql


def test_list_describes_every_job(capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(all_jobs())


def test_run_passes_options_and_writes_the_result(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "weights")
    options = ["--set", "anchor=[1, 0.5]", "--set", "floor=0.4"]
    main(
        [
            "run",
            "score_floored_decay",
            "--data",
            awkward_dir,
            "--out",
            output_dir,
            *options,
        ]
    )
    assert spark.read.parquet(output_dir).agg(F.min("weight")).first()[0] == 0.4


def test_prepare_writes_the_three_extracts(spark, awkward_dir, tmp_path):
    filter_args = ["--city", CITY, "--start", str(START), "--end", str(END)]
    main(["prepare", *filter_args, "--data", awkward_dir, "--out", str(tmp_path)])
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "bookings",
        "details",
        "searches",
    ]
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "searches")),
        awkward_dir,
        logs_sql.SEARCH_SESSIONS,
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (
            ["prepare", "--city", "7", "--start", "1/2/2024", "--out", "unused"],
            "YYYY-MM-DD",
        ),
        (["run", "booking_gmv", "--data", "unused", "--set", "k=3"], "no option 'k'"),
        (
            ["run", "booking_gmv", "--data", "unused", "--set", 'rules={"vat": 1}'],
            "cannot read option rules",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
