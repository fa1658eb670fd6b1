"""Test streaming job output, state retention and state eviction across micro-batches.

Every step restarts the query from its checkpoint. All input lines, names and credentials are synthetic test data.
"""

from __future__ import annotations

import re
import time
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from footfall.functions.bits import VisitorHash
from footfall.operators.arrival import LatenessPolicy
from footfall.operators.windows import SlidingWindows
from footfall.plans.trending.items import ITEM_WINDOWS
from footfall.sources.replay import replay_lines, replay_stream, replay_topic
from footfall.sources.topics import RECORD_TABLE
from footfall.streaming import (
    clicks,
    counters,
    handover,
    rankings,
    revisions,
    risk,
    silence,
    traffic,
    visitors,
)
from tests.support import (
    FileFeed,
    crash_after_writing,
    create_table_with_seq,
    recorded_plans,
    collect_sorted,
    settings,
)


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, tmp_path)


def view(user, ts_s, item=1, behavior="pv"):
    return f"{user},{item},3,{behavior},{ts_s}"


def make_request_row(url, ts_s):
    return (
        f"192.0.2.1 - - 01/01/1970:00:{ts_s // 60:02}:{ts_s % 60:02} +0000 GET {url}",
    )


def count_state_rows(spark, job):
    return spark.read.format("statestore").load(job.checkpoint_path).count()


def test_hot_items_are_emitted_when_any_event_closes_the_window(spark, feed):
    job = rankings.HotItemsJob(spark, None, SlidingWindows(10, 10), 2)
    assert (
        feed.records(
            job,
            view(1, 1, item=9),
            view(1, 2, item=8),
            view(1, 9, item=7),
            "broken",
            None,
        )
        == []
    )
    assert job.skipped_lines == 1
    first_window = [(10_000, 1, 7, 1), (10_000, 2, 8, 1)]
    assert feed.records(job, view(1, 10, behavior="buy")) == first_window
    assert job.open_spans().isEmpty()
    assert feed.records(job, view(1, 9, item=9), view(1, 11)) == first_window
    assert job.late_rows == 1


def test_flushed_windows_are_not_duplicated_when_input_resumes(spark, feed):
    job = rankings.HotItemsJob(spark, None, SlidingWindows(10, 10), 1)
    feed.records(job, view(1, 1))
    job.finish()
    assert collect_sorted(job.result()) == [(10_000, 1, 1, 1)]
    assert feed.records(job, view(1, 2)) == []
    assert feed.records(job, view(1, 10)) == [(10_000, 1, 1, 2)]


def test_late_requests_update_ranking_within_allowed_lateness(spark, feed):
    job = rankings.HotUrlsJob(
        spark,
        None,
        SlidingWindows(10, 10),
        5,
        LatenessPolicy(disorder_s=1, allowed_s=60),
    )
    assert (
        feed.rows(
            job,
            "access_lines",
            *[make_request_row("/a", 1)] * 3,
            make_request_row("/b", 1),
            make_request_row("/c", 70),
        )
        == []
    )
    assert collect_sorted(job.provisional()) == [
        (10_000, 1, "/a", 3),
        (10_000, 2, "/b", 1),
    ]
    assert feed.rows(job, "access_lines", make_request_row("/b", 2)) == []
    final_ranking = [(10_000, 1, "/a", 3), (10_000, 2, "/b", 2)]
    assert collect_sorted(job.provisional()) == final_ranking
    assert feed.rows(job, "access_lines", make_request_row("/c", 71)) == final_ranking
    assert feed.rows(job, "access_lines", make_request_row("/b", 3)) == final_ranking
    assert collect_sorted(job.open_spans().groupBy("url").sum("view_count")) == [
        ("/c", 2)
    ]
    assert job.late_rows == 1


def test_page_views_are_appended_once_and_state_is_evicted(spark, feed):
    job = traffic.PageViewsJob(spark)
    assert feed.records(job, view(1, 0), view(1, 3599)) == []
    assert feed.records(job, view(1, 3600, behavior="cart")) == [(3_600_000, 2)]
    assert feed.records(job, view(1, 5), view(1, 7200)) == [(3_600_000, 2)]
    assert count_state_rows(spark, job) == job.late_rows == 1


def test_session_gap_is_inclusive_and_late_events_are_dropped(spark, feed):
    job = traffic.SessionsJob(spark)
    assert feed.records(job, view(1, 0), view(2, 1800)) == []
    assert feed.records(job, view(1, 1800, behavior="buy"), view(2, 3600)) == []
    closed_sessions = [(1, 0, 1800, 2, 1, 1)]
    assert feed.records(job, view(2, 3601)) == closed_sessions
    assert feed.records(job, view(1, 3000)) == closed_sessions
    assert job.open_visits().count() == job.late_rows == 1
    job.finish()
    assert collect_sorted(job.result()) == [*closed_sessions, (2, 1800, 3601, 3, 3, 0)]


def test_bitmap_counts_update_immediately_and_reset_in_new_directory(spark, feed):
    def make_lines(*users):
        return [("part.csv", view(user, 5)) for user in users]

    job = visitors.BitmapVisitorsJob(spark)
    assert feed.rows(job, "behavior_lines", *make_lines(1386072, 1)) == [(3_600_000, 2)]
    resumed_job = visitors.BitmapVisitorsJob(spark, job.path)
    assert feed.rows(resumed_job, "behavior_lines", *make_lines(3000800, 1, 2)) == [
        (3_600_000, 3)
    ]
    with pytest.raises(ValueError, match="use a new folder"):
        visitors.BitmapVisitorsJob(spark, job.path, VisitorHash(bits=2))
    two_bit_job = visitors.BitmapVisitorsJob(spark, visitor_hash=VisitorHash(bits=2))
    assert feed.rows(two_bit_job, "behavior_lines") == [(3_600_000, 2)]


def test_order_expires_by_event_time_and_late_events_update_status(spark, feed):
    def process_order_events(*events):
        rows = [
            (order_id, event_type, None, None, None, ts_s, None)
            for order_id, event_type, ts_s in events
        ]
        return [row[-1] for row in feed.rows(job, "order_events", *rows)]

    job = risk.OrderStatusJob(spark)
    assert process_order_events((1, "create", None)) == []
    assert process_order_events((1, "create", 0), (2, "pay", 900)) == [
        "open",
        "unmatched",
    ]
    assert process_order_events((2, "create", 901)) == ["expired", "paid"]
    assert process_order_events((1, "pay", 901)) == ["paid_late", "paid"]
    assert process_order_events((1, "cancel", 900)) == ["cancelled", "paid"]
    with pytest.raises(ValueError, match="use a new folder"):
        risk.OrderStatusJob(spark, job.path, term_s=60)


def test_login_alerts_are_emitted_before_failure_streak_ends(spark, feed):
    def process_logins(*attempts):
        return feed.rows(
            job,
            "login_events",
            *[(7, None, None, outcome, ts_s) for outcome, ts_s in attempts],
        )

    job = risk.LoginAlertsJob(spark)
    assert process_logins(("fail", 0), ("fail", 10)) == []
    assert process_logins(("success", 9), ("fail", 20)) == [(4, 7, 20, 0, 3)]
    assert process_logins(("fail", 30), ("fail", 41)) == [
        (4, 7, 20, 0, 3),
        (5, 7, 30, 0, 4),
    ]
    with pytest.raises(ValueError, match="use a new folder"):
        risk.LoginAlertsJob(spark, job.path, least_failures=2)


def make_table_replay(name, replay_fn=replay_stream):
    return partial(replay_fn, name=name)


RESUMABLE_JOBS = {
    "click_verification_stream": (
        clicks.ClickVerificationJob,
        make_table_replay("promo_events"),
    ),
    "hot_items_stream": (
        lambda spark: rankings.HotItemsJob(spark, None, ITEM_WINDOWS, 3),
        replay_topic,
    ),
    "hot_urls_provisional": (
        revisions.RevisedUrlsJob,
        make_table_replay("access_lines"),
    ),
    "login_failure_stream": (risk.LoginAlertsJob, make_table_replay("login_events")),
    "order_status_stream": (risk.OrderStatusJob, make_table_replay("order_events")),
    "page_views_stream": (traffic.PageViewsJob, replay_topic),
    "partition_silence_stream": (
        partial(silence.IdlePartitionJob, clock_column="appended_at"),
        make_table_replay(RECORD_TABLE),
    ),
    "running_visitors_stream": (
        visitors.RunningVisitorsJob,
        make_table_replay("behavior_lines"),
    ),
    "unique_visitors_bitmap": (
        visitors.BitmapVisitorsJob,
        make_table_replay("behavior_lines", replay_lines),
    ),
    "unique_visitors_stream": (
        visitors.ExactVisitorsJob,
        make_table_replay("behavior_events"),
    ),
    "user_sessions_stream": (traffic.SessionsJob, replay_topic),
    "user_totals_stream": (
        counters.user_totals_job,
        make_table_replay("behavior_events"),
    ),
    "windowed_word_count": (
        partial(traffic.word_count_job, clock_column="received_at"),
        make_table_replay("text_feed"),
    ),
}


def replay_with_crash(job, streams):
    job.catch_up(next(streams))
    stream = next(streams)
    crash_after_writing(job, stream)
    return job.replay([stream])


def test_late_data_handling_is_independent_of_file_layout_parallelism_and_crashes(
    spark, tmp_path
):
    def make_job():
        return rankings.HotUrlsJob(
            spark,
            None,
            SlidingWindows(10, 10),
            5,
            LatenessPolicy(disorder_s=1, allowed_s=60),
        )

    # The first /late request arrives in the same batch as the request that closes its window; the second does not.
    log_rows = [
        make_request_row("/a", 1),
        make_request_row("/b", 80),
        make_request_row("/late", 2),
        make_request_row("/late", 3),
        *[make_request_row("/b", 81)] * 2,
    ]
    for num_files in (1, 6):
        log_df = create_table_with_seq(spark, "access_lines", log_rows).repartition(
            num_files
        )
        log_df.write.parquet(f"{tmp_path}/{num_files}/access_lines.parquet")
    expected = [(10_000, 1, "/a", 1), (10_000, 2, "/late", 1), (90_000, 1, "/b", 3)]
    assert (
        collect_sorted(
            make_job().replay(replay_lines(spark, f"{tmp_path}/1", "access_lines"))
        )
        == expected
    )
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 2},
    ):
        assert (
            collect_sorted(
                replay_with_crash(
                    make_job(), replay_lines(spark, f"{tmp_path}/6", "access_lines")
                )
            )
            == expected
        )


def test_batch_writes_only_new_rows_when_no_window_closes(spark, feed, monkeypatch):
    monkeypatch.setattr(handover, "LONGEST_CHAIN", 2)
    job = rankings.HotItemsJob(spark, None, SlidingWindows(10, 10), 1)
    feed.records(job, *[view(1, 1, item) for item in range(50)])
    with recorded_plans() as plans:
        feed.records(job, view(1, 2))
    assert len(plans) == 1 and spark.read.parquet(f"{job.path}/open/1").count() == 1
    for ts_s in (3, 10, 20, 21):
        output_rows = feed.records(job, view(1, ts_s))
    assert output_rows == [(10_000, 1, 1, 3), (20_000, 1, 1, 1)]
    assert (
        job.slides.location.names() == ["4", "5"]
        and job.slides.before(6)[0].count() == 3
    )


def test_visitor_is_not_double_counted_when_processing_time_moves_backward(spark, feed):
    job = visitors.ExactVisitorsJob(spark)
    assert feed.rows(job, "behavior_events", (7, 1, 1, "pv", 5)) == [(3_600_000, 1)]
    crash_after_writing(job, feed.deliver("behavior_events", [(2, 7, 1, 1, "pv", 6)]))
    # Deliberately backdate the uncommitted batch in the offset log that Spark recovers it from.
    offsets_dir = Path(urlsplit(job.checkpoint_path).path, "offsets")
    (offsets_dir / "1").write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", (offsets_dir / "1").read_text())
    )
    (offsets_dir / ".1.crc").unlink()
    assert feed.rows(job, "behavior_events") == [(3_600_000, 1)]


def test_running_job_reports_idle_partition_without_new_input(spark, feed):
    def await_alert(condition):
        deadline = time.time() + 90
        while not (
            job.alerts.exists() and (alert := job.result().where(condition).first())
        ):
            assert time.time() < deadline and query.isActive
            time.sleep(0.2)
        return alert

    job = silence.IdlePartitionJob(spark, limit_ms=500)
    query = job.start(feed.deliver_records("sign of life"), interval_s=1)
    try:
        open_alert = await_alert("resumed_at_ms is null")
        feed.deliver_records(None)
        resolved_alert = await_alert("resumed_at_ms is not null")
    finally:
        query.stop()
    assert (
        resolved_alert.silent_from_ms == open_alert.silent_from_ms
        and resolved_alert.silent_ms > open_alert.silent_ms > 500
    )
    assert tuple(resolved_alert) in feed.records(job)


def test_click_verification_waits_for_late_impressions_and_emits_once(spark, feed):
    def process_promo_events(*events):
        return feed.rows(
            job,
            "promo_events",
            *[(user, None, behavior, 1, None, ts_s) for user, behavior, ts_s in events],
        )

    job = clicks.ClickVerificationJob(spark)
    assert (
        process_promo_events(
            (1, "click", 1000), (2, "click", 1000), (2, "show", 399), (9, "show", 4600)
        )
        == []
    )
    late_click = (6, 1, 1, "too_late", None, None)
    assert process_promo_events(
        (1, "show", 1000), (1, "click", 999), (2, "show", 999)
    ) == [late_click]
    assert process_promo_events((9, "show", 4601)) == [
        (1, 1, 1, "verified", 5, 0),
        (2, 2, 1, "not_shown", None, None),
        late_click,
    ]
