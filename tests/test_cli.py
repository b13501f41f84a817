import re
from datetime import date, datetime, timedelta

import pytest

from martspark import cli
from martspark.catalog import get_all_jobs
from martspark.plans.shop.loader import SourceCalendar


def parse_cli_args(command):
    job, *options = command.split()
    return vars(cli.build_parser().parse_args([job, "--data", "raw", *options]))


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "daily_sales_backfill --first-day 2026-03-01 --last-day 2026-03-02",
            {"first_day": date(2026, 3, 1)},
        ),
        (
            "shop_dimensions_refresh --force --warehouse kept",
            {"force": True, "warehouse_dir": "kept"},
        ),
        (
            "users_ingest --since 2026-03-01 --before none",
            {"since": datetime(2026, 3, 1), "before": None},
        ),
        ("trip_medallion_load --start-from silver", {"start_from": "silver"}),
        ("source_freshness --allowed-age 1.5", {"allowed_age": timedelta(minutes=90)}),
        (
            "user_profile_integration --side-files contact_prefs=p.json",
            {"side_files": {"contact_prefs": "p.json"}},
        ),
        (
            "daily_sales_scheduled_catch_up --calendar 2026-01-01,2026-01-09,2026-01-05",
            {
                "calendar": SourceCalendar(
                    date(2026, 1, 1), date(2026, 1, 9), date(2026, 1, 5)
                )
            },
        ),
    ],
)
def test_parses_options_into_typed_parameters(command, expected):
    options = parse_cli_args(command)
    assert {name: options[name] for name in expected} == expected


@pytest.mark.parametrize(
    "command",
    [
        "trip_medallion_load --start-from gold",
        "order_stream --task land",
        "no_such_job",
    ],
)
def test_rejects_invalid_or_missing_options(command):
    with pytest.raises(SystemExit):
        parse_cli_args(command)


def test_lists_every_job_with_summary(capsys):
    cli.main(["list"])
    listing = capsys.readouterr().out
    assert re.findall(r"^- `(\w+)`: \w", listing, re.MULTILINE) == list(get_all_jobs())


def test_writes_job_result_to_output_path(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(
        [
            "best_selling_products",
            "--data",
            sample_dir,
            "--count",
            "3",
            "--output",
            f"{tmp_path}/best.csv",
        ]
    )
    assert (
        spark.read.csv(
            f"{tmp_path}/best.csv", header=True, multiLine=True, escape='"'
        ).count()
        == 3
    )
