"""Reports for planners and buyers: bounds, large baskets and refreshed weeks, on small made-up events."""

import os

import pytest

from clickstream.operators.capacity import peak_sessions_by_day
from clickstream.operators.products import products_bought_together
from clickstream.operators.sessionize import session_keys_only
from clickstream.plans import insights, insights_sql
from clickstream.plans.loads import load_events
from clickstream.sinks.weekly_report import read_weekly_report, refresh_weekly_report, save_weekly_report
from clickstream.sources.tables import shop_events
from tests import duck_compare as compare


@pytest.mark.parametrize("large_basket", [1, 3, 10])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_large_baskets_count_like_others(spark, data_root, folder, large_basket):
    tables = data_root / folder
    found = products_bought_together(shop_events(spark, str(tables)), large_basket=large_basket)
    expected = compare.duck_rows(compare.duck(tables), insights_sql.PRODUCTS_BOUGHT_TOGETHER_SQL)
    ok, message = compare.same_bag(compare.spark_rows(found), expected)
    assert ok, message


def test_users_of_every_range_are_within_the_error_bound(spark, data_root):
    tables = data_root / "sf0.1"
    found = {tuple(r)[:2]: r["users_estimate"] for r in insights.users_in_any_range_job(spark, str(tables)).collect()}
    exact = {r[:2]: r[2] for r in compare.duck_rows(compare.duck(tables), insights_sql.USERS_IN_ANY_RANGE_SQL)}
    assert found.keys() == exact.keys()
    assert all(abs(found[r] - users) <= 0.05 * users for r, users in exact.items())


def _events(spark, rows):
    columns = "event_time string, event_type string, product_id long, category_id long, category_code string, brand string, price double, user_id long, user_session string"
    return spark.createDataFrame([(f"2024-{time} UTC", "view", 1, 1, None, None, 1.0, user, "s") for time, user in rows], columns)


def test_a_session_past_midnight_counts_on_both_days(spark):
    late = [("03-04 14:59:58", 1), ("03-04 15:00:01", 1), ("03-04 14:59:59", 2), ("03-04 15:00:05", 3)]
    found = peak_sessions_by_day(session_keys_only(_events(spark, late))).collect()
    assert sorted((r["event_date_kst"], r["peak_sessions"], str(r["peak_time_kst"])) for r in found) == [
        ("2024-03-04", 2, "2024-03-04 23:59:59"), ("2024-03-05", 1, "2024-03-05 00:00:00"),
    ]


def test_only_changed_weeks_are_written_again(spark, tmp_path):
    """The second load replaces a Monday whose old rows belong to a session that started on the Sunday before."""
    root, report = str(tmp_path / "table"), str(tmp_path / "report")
    first = [("03-03 14:59:00", 1), ("03-03 15:01:00", 1), ("02-20 10:00:00", 2), ("03-12 10:00:00", 3)]
    load_events(_events(spark, first), root, "first")
    save_weekly_report(spark, root, report)
    files = lambda: {f for d, _, names in os.walk(report) for f in [os.path.join(d, n) for n in names] if f.endswith(".parquet")}
    before = files()
    load = load_events(_events(spark, [("03-03 15:01:00", 4), ("03-03 15:02:00", 5)]), root, "second")
    assert [str(w) for w in refresh_weekly_report(spark, root, report, load)] == ["2024-02-26", "2024-03-04"]
    assert {f.split("/")[-2][-10:] for f in files() & before} == {"2024-02-19", "2024-03-11"}
    rows = sorted((str(r[0]), r[1], r[2]) for r in read_weekly_report(spark, report).collect())
    assert rows == [("2024-02-19", 1, 1), ("2024-02-26", 1, 1), ("2024-03-04", 2, 2), ("2024-03-11", 1, 1)]
