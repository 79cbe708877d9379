"""Test the data quality and ingestion monitoring reports on synthetic rows with known defects."""

from collections import Counter
from datetime import date, datetime, timedelta

from licentia.plans.intake.arrivals import download_outcomes, feed_delays
from licentia.plans.quality.values import propose_repairs
from licentia.plans.quality.volumes import detect_missing_rate_changes
from tests.support import to_multiset, create_df, table


def test_proposes_repair_only_if_result_parses(spark):
    proposals = [
        ("date_issued", "01/05/2020 12:00:00 AM", "time_of_day", "01/05/2020"),
        ("date_issued", "2020-01-05", "year_first", "01/05/2020"),
        ("date_issued", "19/10/2017", "day_first", "10/19/2017"),
        ("date_issued", "01/05/20", "short_year", "01/05/2020"),
        ("date_issued", "1/5/2020", "unpadded", "01/05/2020"),
        ("date_issued", "02/30/2020", None, None),
        ("ward", "7.0", "zero_fraction", "7"),
        ("ward", "7.6", None, None),
        ("license_id", "1,027,819", "thousands", "1027819"),
        ("license_id", "3,001,099,121", None, None),
        ("latitude", "38,234", "decimal_comma", "38.234"),
    ]
    valid_row = {"date_issued": "01/05/2020", "ward": "  "}
    raw_df = table(
        spark,
        "license_export",
        [valid_row, *({name: f" {value}"} for name, value, *_ in proposals * 2)],
    )
    assert to_multiset(propose_repairs(raw_df)) == Counter(
        (name, value, 2, *repair) for name, value, *repair in proposals
    )


def test_flags_missing_rate_change_only_if_large_and_significant(spark):
    daily_stats = [
        (1000, 1, "first"),
        (1000, 4, "ok"),
        (1000, 500, "emptier"),
        (2000, 1400, "ok"),
        (1000, 100, "fuller"),
    ]
    rows = (
        (date(2026, 7, day), [None, " "][i % 2] if i < missing_count else "x")
        for day, (row_count, missing_count, _) in enumerate(daily_stats, 1)
        for i in range(row_count)
    )
    report_df = detect_missing_rate_changes(
        {"licenses": create_df(spark, "export_date date, ward string", *rows)}
    )
    assert to_multiset(report_df, "row_count", "gaps", "status") == Counter(daily_stats)


def test_partial_download_counts_as_abandoned_unless_completed_file_exists(spark):
    landing_days = {
        "a.csv": 1,
        "a.csv.part": 1,
        "b.csv": 2,
        "c.csv.part": 3,
        "c.csv.17.part": 3,
    }
    files = (
        {
            "dataset": "owners",
            "export_date": date(2026, 7, 1),
            "file_name": name,
            "landed_at": datetime(2026, 7, day),
        }
        for name, day in landing_days.items()
    )
    outcomes_df = download_outcomes(table(spark, "export_files", files))
    assert to_multiset(outcomes_df) == {
        ("owners", date(2026, 7, 1), 2, 1, 3, 1, datetime(2026, 7, 2)): 1
    }


def test_feed_delays_count_each_update_once_in_whole_minutes(spark):
    updated_at = datetime(2026, 7, 1, 23, 59, 30)
    updates = (
        {
            "update_id": seconds,
            "updated_at": updated_at,
            "published_at": updated_at + timedelta(seconds=seconds),
        }
        for seconds in (59, 60, 172_920, 172_920)
    )
    delays_df = feed_delays(table(spark, "license_updates", updates))
    assert to_multiset(delays_df) == {(date(2026, 7, 1), 3, 961.0, 1, 2882, 2882): 1}
