"""Tests that missing, truncated and duplicated exports are flagged, and normal days are not."""

import random
from datetime import date, timedelta

from pyspark.sql.functions import concat_ws

from tests.building import make_line, silver
from tillhouse.operators.cleaning import clean_lines
from tillhouse.quality.anomalies import detect_daily_anomalies
from tillhouse.sources.inputs import read_clean, read_input


def collect_verdicts(lines_df):
    return {
        f"{row.region} {row.order_date}": row.verdict
        for row in detect_daily_anomalies(lines_df).collect()
    }


def region_day():
    return concat_ws(" ", "region", "order_date")


def get_high_volume_days(lines_df):
    return sorted(
        day
        for day, count in lines_df.groupBy(region_day()).count().collect()
        if count > 5
    )


def test_flags_anomalies_but_not_low_volume_weekday_or_single_large_order(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(16)]
    order_counts = [40, 44, 38, 40, 40, 41, 40, 0, 40, 120, 5, 40, 40, 39, 40, 30]
    rows = [
        make_line(order_date=str(day), order_id=str(i))
        for day, count in zip(mondays, order_counts)
        for i in range(count)
    ]
    rows += [row for row in rows if row["order_date"] == str(mondays[3])]
    rows += [
        make_line(order_date=str(mondays[5]), product_name=str(i)) for i in range(200)
    ]
    rows += [make_line(order_date=str(day + timedelta(1))) for day in mondays]
    anomalies_df = detect_daily_anomalies(
        silver(spark, rows), as_of=mondays[-1] + timedelta(2)
    )
    assert sorted(
        anomalies_df.select("order_date", "lines", "usual_orders", "verdict").collect()
    ) == [
        (mondays[3], 80, 40, "repeated"),
        (mondays[7], 0, 40, "missing"),
        (mondays[9], 120, 40, "high"),
        (mondays[10], 5, 40, "low"),
    ]


def test_detects_duplicated_and_removed_days(spark, large_tables):
    lines_df = clean_lines(read_input(spark, large_tables, "regional_lines"))
    baseline_verdicts = collect_verdicts(lines_df)
    normal_days = [
        day for day in get_high_volume_days(lines_df) if day not in baseline_verdicts
    ]
    random.Random(0).shuffle(normal_days)
    duplicated = normal_days[:40]
    removed = normal_days[40:80]
    unchanged = normal_days[80:]
    corrupted_df = lines_df.where(~region_day().isin(removed)).union(
        lines_df.where(region_day().isin(duplicated))
    )
    verdicts = collect_verdicts(corrupted_df)
    assert [verdicts.get(day) for day in duplicated].count("repeated") >= 0.95 * len(
        duplicated
    )
    assert [verdicts.get(day) for day in removed].count("missing") >= 0.95 * len(
        removed
    )
    assert len(verdicts.keys() & unchanged) < 0.01 * len(unchanged)


def test_detects_duplicated_days_in_clean_history_with_few_false_positives(
    spark, large_tables
):
    lines_df = read_clean(spark, large_tables)
    days = get_high_volume_days(lines_df)
    duplicated = days[::90]
    verdicts = collect_verdicts(
        lines_df.union(lines_df.where(region_day().isin(duplicated)))
    )
    assert [verdicts.get(day) for day in duplicated].count("repeated") >= 0.95 * len(
        duplicated
    )
    assert len(verdicts.keys() - duplicated) < 0.01 * len(days)
