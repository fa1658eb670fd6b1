"""Boundary tests for each business rule, using synthetic rows and hand-computed expected results."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from footfall.cli import table_commands
from footfall.operators.arrival import LatenessPolicy
from footfall.operators.windows import SlidingWindows
from footfall.plans.lateness.allowance import compare_allowed_lateness, list_revisions
from footfall.plans.marketing.ads import compute_channel_conversion
from footfall.plans.risk.logins import find_takeover_orders
from footfall.plans.risk.orders import find_expired_orders, reconcile_payments
from footfall.plans.sales.carts import find_abandoned_carts
from footfall.plans.sales.cross_selling import mine_category_rules
from footfall.plans.sales.revenue import compute_rfm_scores, aggregate_daily_sales
from footfall.plans.traffic.backfill import HourlyTraffic
from footfall.plans.traffic.journeys import compute_conversion_funnel
from footfall.plans.traffic.navigation import compute_page_engagement
from tests.support import (
    assert_same_rows,
    create_table_with_seq,
    collect_sorted,
    write_table,
)

QUERIES = table_commands()


def orders(spark, *events):
    """Build order events from (order ID, type, amount, time) tuples, reusing the order ID as user and item ID."""
    rows = [
        (order_id, event_type, order_id, order_id, cents, ts_s, None)
        for order_id, event_type, cents, ts_s in events
    ]
    return create_table_with_seq(spark, "order_events", rows)


def requests(spark, *rows):
    """Build requests from (url, time) tuples, all with the same IP address."""
    numbered_rows = [(seq, "192.0.2.1", *row) for seq, row in enumerate(rows, 1)]
    return spark.createDataFrame(
        numbered_rows, "seq bigint, ip string, url string, ts_s bigint"
    )


def test_order_expires_one_second_after_deadline(spark):
    created = [(order_id, "create", 50, 0) for order_id in (1, 2, 3, 4)] + [
        (5, "create", 50, 1)
    ]
    settled = [
        (1, "pay", 50, 900),
        (2, "pay", 50, 901),
        (3, "cancel", None, 900),
        (4, "cancel", None, 901),
    ]
    expired = find_expired_orders(orders(spark, *created, *settled))
    assert collect_sorted(expired) == [(2, 2, 50, 900, 901), (4, 4, 50, 900, None)]


def test_reconciliation_reports_payment_issues(spark):
    events = orders(
        spark,
        *[(order_id, "create", 50, 10) for order_id in (1, 2, 3, 4)],
        (1, "pay", 50, 10),
        (2, "pay", 49, 9),
        (3, "pay", 50, 11),
        (3, "pay", 50, 11),
        (4, "pay", None, 11),
        (4, "cancel", None, 12),
        (5, "pay", 7, 1),
    )
    assert collect_sorted(reconcile_payments(events.union(events))) == [
        (2, "paid_before_order", 1, 49),
        (2, "wrong_amount", 1, 49),
        (3, "paid_twice", 2, 100),
        (4, "paid_and_cancelled", 1, 0),
        (5, "no_order", 1, 7),
    ]


def test_takeover_requires_three_failures_in_five_minutes_and_order_within_one_hour(
    spark,
):
    attempts = [(user, "fail", 699 if user == 2 else 700) for user in range(1, 6)]
    attempts += [
        (user, *attempt)
        for user in range(1, 6)
        for attempt in [("fail", 999), ("fail", 1000), ("success", 1000)]
    ]
    logins = [
        (user, "192.0.2.1", None, outcome, ts_s) for user, outcome, ts_s in attempts
    ]
    order_events = orders(
        spark,
        *[
            (user, "create", 1, ts_s)
            for user, ts_s in enumerate([4600, 4600, 4601, 999, 1000], 1)
        ],
    )
    takeover_orders = find_takeover_orders(
        create_table_with_seq(spark, "login_events", logins), order_events
    )
    assert collect_sorted(takeover_orders) == [
        (1, 1, 4600, 1000, "192.0.2.1", 3),
        (5, 5, 1000, 1000, "192.0.2.1", 3),
    ]


def test_request_is_late_from_one_to_sixty_seconds_after_window_end(spark):
    log = requests(
        spark,
        *[
            row
            for clock_s in (10, 11, 70, 71)
            for row in (("/clock", clock_s), ("/a", 9))
        ],
    )
    revisions = list_revisions(log, SlidingWindows(10, 10), LatenessPolicy(1, 60))
    assert collect_sorted(revisions) == [(4, 10_000, "/a", 2), (6, 10_000, "/a", 3)]


def test_allowed_lateness_determines_which_windows_drop_late_request(spark):
    # The second request belongs to the windows ending at 5 and 10, and arrives when the max event time is 21.
    losses = compare_allowed_lateness(
        requests(spark, ("/", 21), ("/", 0)),
        SlidingWindows(10, 5),
        [10, 11, 15, 16],
        disorder_s=1,
    )
    assert collect_sorted(losses) == [
        (10, 1, 1, 0.5),
        (11, 1, 0, 0.25),
        (15, 1, 0, 0.25),
        (16, 0, 0, 0.0),
    ]


def test_install_is_attributed_to_last_click_channel_within_one_day(spark):
    events = [(1, "mail", "show", 0)] * 4 + [
        (1, "mail", "click", 0),
        (2, "mail", "click", 0),
    ]
    events += [
        (3, "search", "click", 0),
        (1, "store", "install", 86_400),
        (3, "store", "install", 86_401),
    ]
    promo_events = create_table_with_seq(
        spark, "promo_events", [(*row[:3], 1, "/", row[3]) for row in events]
    )
    assert collect_sorted(compute_channel_conversion(promo_events)) == [
        ("mail", 4, 2, 1, 0.5, 0.5),
        ("search", 0, 1, 0, None, 0.0),
    ]


def test_funnel_requires_ordered_steps_within_one_day_of_first_view(spark):
    journeys = {
        1: [("pv", 0), ("cart", 0), ("buy", 0)],
        2: [("pv", 0), ("fav", 86_400), ("buy", 86_400)],
        3: [("pv", 0), ("pv", 5), ("cart", 86_401)],
        4: [("pv", 0), ("buy", 9), ("cart", 10), ("buy", 86_401)],
        5: [("cart", 86_399), ("pv", 86_400), ("buy", 86_401)],
        6: [("cart", 0), ("buy", 1)],
    }
    events = [
        (user, 1, None, *step) for user, steps in journeys.items() for step in steps
    ]
    funnel = compute_conversion_funnel(
        create_table_with_seq(spark, "behavior_events", events)
    )
    assert collect_sorted(funnel) == [("1970-01-01", 4, 3, 2), ("1970-01-02", 1, 0, 0)]


def test_cart_is_abandoned_after_more_than_one_day_without_purchase(spark):
    histories = {
        1: [("cart", 9), ("cart", 9)],
        2: [("cart", 10)],
        3: [("cart", 0), ("buy", 0)],
        4: [("buy", 0), ("cart", 1)],
        5: [("cart", 0), ("cart", 10)],
        6: [("cart", 0), ("buy", 86_405)],
        7: [("cart", 0), ("buy", None), ("pv", 86_410)],
        None: [("cart", 0)],
    }
    events = [
        (user, 1, None, *step) for user, steps in histories.items() for step in steps
    ]
    carts = find_abandoned_carts(
        create_table_with_seq(spark, "behavior_events", events)
    )
    assert collect_sorted(carts) == [
        (1, 1, 9, 86_401, False),
        (4, 1, 1, 86_409, True),
        (7, 1, 0, 86_410, False),
    ]


def test_streak_ends_at_first_window_without_item(spark, tmp_path):
    # Item 1 is viewed again just in time to leave no gap between windows. Item 2's second view falls one slide later.
    views = [
        (seq, 7, item, 1, "pv", ts_s)
        for seq, (item, ts_s) in enumerate([(1, 0), (1, 3899), (2, 0), (2, 3900)])
    ]
    write_table(tmp_path / "behavior_events.parquet", "behavior_events", views)
    streaks = [
        row[:4]
        for row in collect_sorted(QUERIES["hot_item_streaks"](spark, str(tmp_path)))
    ]
    assert streaks == [
        (1, 300_000, 7_200_000, 24),
        (2, 300_000, 3_600_000, 12),
        (2, 4_200_000, 7_500_000, 12),
    ]


def test_session_allows_thirty_minute_gap_and_ignores_static_files(spark):
    log = requests(
        spark,
        ("/a?x", 0),
        ("/b", 1800),
        ("/s.css", 3000),
        ("/a", 3601),
        ("/b", 9000),
        ("/b", 9000),
    )
    assert collect_sorted(compute_page_engagement(log)) == [
        ("/a", 2, 2, 1, 1, 0.5, 1800.0),
        ("/b", 3, 1, 2, 0, 0.0, 0.0),
    ]


def test_daily_sales_and_rfm_scores(spark):
    events = orders(
        spark,
        *[(order_id, "create", 10 * order_id, 86_399) for order_id in (1, 2, 3)],
        *[(1, "pay", 10, 90_000)] * 2,
        (2, "pay", 20, 90_000),
        (2, "cancel", None, None),
        (3, "pay", 5, 90_010),
    )
    item_categories = create_table_with_seq(
        spark,
        "behavior_events",
        [(None, 1, category, None, None) for category in (9, 8, None, None)],
    )
    assert collect_sorted(aggregate_daily_sales(events, item_categories)) == [
        ("1970-01-01", "(unknown)", 2, 1, 1, 30),
        ("1970-01-01", "8", 1, 1, 1, 10),
    ]
    expected_scores = [
        (1, 10, 1, 20, 1, 1, 2),
        (2, 10, 1, 20, 1, 1, 2),
        (3, 0, 1, 5, 4, 1, 1),
    ]
    assert collect_sorted(compute_rfm_scores(events.union(events))) == expected_scores


def test_association_rule_requires_one_percent_support_and_fifty_percent_confidence(
    spark,
):
    baskets = [(2, 10)] * 7 + [(2,)] * 7 + [(10,)] * 8 + [(3, 4)] * 6 + [(5,)] * 672
    favorite_events = [
        (user, None, category, "fav", None)
        for user, basket in enumerate(baskets)
        for category in basket
    ]
    rules = mine_category_rules(
        create_table_with_seq(spark, "behavior_events", favorite_events)
    )
    assert_same_rows(rules.collect(), [("2", 10, 7, 0.5, 0.5 / (15 / 700))])


def test_crawlers_are_detected_and_can_be_excluded_from_ranking(spark, tmp_path):
    def make_log_lines(address, page_count, static_count):
        urls = [f"/{address}/{page}" for page in range(page_count)] + [
            "/s.js"
        ] * static_count
        return [f"{address} - - 01/03/2024:00:00:00 +0000 GET {url}" for url in urls]

    log = (
        make_log_lines("a-crawler", 39, 2)
        + make_log_lines("browser", 38, 2)
        + make_log_lines("narrow", 29, 0)
    )
    write_table(tmp_path / "access_lines.parquet", "access_lines", enumerate(log))
    classified = QUERIES["crawler_addresses"](
        spark, str(tmp_path), list_path=f"{tmp_path}/list"
    )
    assert collect_sorted(classified.where("is_crawler")) == [
        ("a-crawler", 41, 2, 39, 41, True)
    ]
    ranking = QUERIES["hot_urls"](spark, str(tmp_path), exclude_path=f"{tmp_path}/list")
    assert {row[2:] for row in collect_sorted(ranking.where("rank <= 2"))} == {
        ("/s.js", 2),
        ("/browser/0", 1),
    }


def test_corrected_delivery_removes_stale_hours(spark, tmp_path):
    def make_view_events(*timestamps):
        return create_table_with_seq(
            spark, "behavior_events", [(7, 1, 1, "pv", ts_s) for ts_s in timestamps]
        )

    traffic = HourlyTraffic(spark, str(tmp_path))
    traffic.merge(make_view_events(0), "first-load")
    traffic.merge(make_view_events(0, 3600), "march")
    traffic.merge(make_view_events(7200), "march")
    assert collect_sorted(traffic.read()) == [
        (3_600_000, 1, 1, 0),
        (10_800_000, 1, 1, 1),
    ]


MARKED, PLAIN = "\ufeff8,2,3,pv,5", "7,1,3,pv,5"


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("page_views", [(3_600_000, 1)]),
        ("unique_visitors", [(3_600_000, 1)]),
        ("unique_visitors_bitmap", [(3_600_000, 1)]),
        ("hot_items", [(slide * 300_000, 1, 1, 1) for slide in range(1, 13)]),
        (
            "publish_file_to_topic",
            [
                ("behavior", PLAIN, 1),
                ("behavior", "\ufeff", 1),
                ("behavior", MARKED, 3),
            ],
        ),
    ],
)
def test_leading_bom_is_preserved_at_start_of_file(spark, tmp_path, name, expected):
    lines = list(enumerate([MARKED, PLAIN, MARKED, MARKED, "\ufeff"]))
    timestamp = datetime(2024, 3, 1, tzinfo=timezone.utc)
    write_table(
        tmp_path / "behavior_lines.parquet",
        "behavior_lines",
        [(seq, "a.csv", line) for seq, line in lines],
    )
    write_table(
        tmp_path / "text_feed.parquet",
        "text_feed",
        [(seq, timestamp, line) for seq, line in lines],
    )
    assert collect_sorted(QUERIES[name](spark, str(tmp_path))) == expected
