from datetime import date, datetime

from martspark.functions import dates

# Local times that fall in the spring DST gap and the autumn DST overlap of the test session's time zone.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)
DST_OVERLAP_TIME = datetime(2026, 11, 1, 1, 30, 0, 123456)


def test_parse_iso_instant_converts_to_utc(outcomes):
    expected = {
        "2026-03-08T02:30:00Z": DST_GAP_TIME,
        "2026-03-08T05:30:00+03:00": DST_GAP_TIME,
        "2026-10-31T20:00:00.123456-0530": DST_OVERLAP_TIME,
    }
    invalid = [
        "2026-02-30T00:00:00Z",
        "2026-03-08T02:30:00",
        "2026-03-08T02:30Z",
        "2026-03-08T02:30:00Z\n",
        "",
    ]
    expected |= dict.fromkeys(invalid)
    assert outcomes(dates.parse_iso_instant("x"), expected) == expected


def test_parse_iso_date_accepts_only_valid_full_dates(outcomes):
    expected = {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(
        ["2026-02-29", "2026-2-1", "2026", "2026-02-01T00"]
    )
    assert outcomes(dates.parse_iso_date("x"), expected) == expected


def test_from_epoch_seconds_returns_null_for_invalid_or_out_of_range_values(outcomes):
    expected = {
        "1772937000": DST_GAP_TIME,
        "-0.5": datetime(1969, 12, 31, 23, 59, 59, 500000),
        "1e15": None,
        "soon": None,
    }
    assert outcomes(dates.from_epoch_seconds("x"), expected) == expected


def test_timestamp_ntz_round_trips_through_utc(outcomes):
    expected = {
        timestamp: timestamp
        for timestamp in (
            DST_GAP_TIME,
            DST_OVERLAP_TIME,
            datetime(1969, 1, 1, 0, 0, 0, 1),
        )
    }
    assert (
        outcomes(dates.to_utc_ntz(dates.from_utc_ntz("x")), expected, "timestamp_ntz")
        == expected
    )


def test_whole_seconds_between_truncates_endpoints_and_ignores_dst(outcomes):
    start = dates.timestamp_ntz_literal(datetime(2026, 3, 8, 1, 30, 0, 900000))
    expected = {
        datetime(2026, 3, 8, 1, 30, 1, 100000): 1,
        DST_GAP_TIME: 3600,
        datetime(2026, 3, 8, 3, 30): 7200,
    }
    assert (
        outcomes(dates.whole_seconds_between(start, "x"), expected, "timestamp_ntz")
        == expected
    )


def test_day_part_labels_only_valid_hours(outcomes):
    expected = {
        -1: None,
        5: "night",
        6: "morning",
        12: "midday",
        17: "afternoon",
        22: "evening",
        23: "night",
        24: None,
    }
    assert outcomes(dates.day_part("x"), expected, "int") == expected
