"""Tests for file-backed topics and the parts of the Kafka integration that run without a broker."""

from __future__ import annotations

import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from footfall.functions.text import TRIM_CHARS
from footfall.sources.topics import (
    KafkaTopic,
    encode_records,
    from_kafka_columns,
    open_topic,
    to_kafka_columns,
)
from footfall.streaming import topics
from tests.support import (
    FileFeed,
    assert_same_rows,
    crash_after_writing,
    connect_duckdb,
    collect_sorted,
    table,
)


def lines(spark, *texts):
    return spark.createDataFrame(zip(texts), "line string").coalesce(1)


def read_decoded_records(data_dir):
    query = "SELECT partition_no, msg_offset, msg_value FROM behavior_topic WHERE topic = 'behavior'"
    records = connect_duckdb(data_dir).sql(query).fetchall()
    return [
        (*position, None if raw is None else raw.decode(errors="replace"))
        for *position, raw in records
    ]


def reference_parse_line(line):
    fields = [field.strip(TRIM_CHARS) for field in (line or "").split(",")]
    if len(fields) < 5 or not all(
        re.fullmatch(r"[+-]?[0-9]+", fields[index]) for index in (0, 1, 2, 4)
    ):
        return None
    user, item, category, ts_s = (int(fields[index]) for index in (0, 1, 2, 4))
    in_range = all(
        -(2**bits) <= value < 2**bits
        for value, bits in ((user, 63), (item, 63), (category, 31))
    )
    return (
        (user, item, category, fields[3], ts_s)
        if in_range and 0 <= ts_s <= 253402300799
        else None
    )


def test_consumed_values_are_decoded_with_replacement(spark, awkward_data):
    assert_same_rows(
        topics.consume_topic(spark, awkward_data).collect(),
        read_decoded_records(awkward_data),
    )


def test_ingestion_deduplicates_events_across_restarts(spark, awkward_data):
    expected = {
        reference_parse_line(line) for *_, line in read_decoded_records(awkward_data)
    } - {None}
    assert_same_rows(
        topics.ingest_topic_stream(spark, awkward_data, deliveries=3).collect(),
        expected,
    )


def test_landing_job_drops_late_duplicates_quarantines_invalid_records_and_recovers_from_crash(
    spark, tmp_path
):
    feed = FileFeed(spark, tmp_path)
    job = topics.LandingJob(spark)
    assert feed.records(job, None, "1,2") == []
    feed.records(job, "1,2,3,pv,5", "1,2,3,pv,900000")
    crash_after_writing(
        job, feed.deliver_records(" +1,2,3, pv,05,extra", "1,2,3,PV,5", "x,2,3,pv,5")
    )
    assert feed.records(job) == [
        (1, 2, 3, "PV", 5),
        (1, 2, 3, "pv", 5),
        (1, 2, 3, "pv", 900000),
    ]
    expected_quarantine = [
        (0, 1, None, "no_value"),
        (0, 2, "1,2", "too_few_fields"),
        (0, 7, "x,2,3,pv,5", "bad_number"),
    ]
    assert collect_sorted(job.quarantine()) == expected_quarantine


def test_consumer_starts_at_earliest_or_latest_and_resumes_from_last_offset(
    spark, tmp_path, capsys
):
    def consume(name, **options):
        result = topics.live_consume_topic(
            spark, broker, str(tmp_path / name), until="idle", **options
        )
        return [row.line for row in result.orderBy("msg_offset").collect()]

    broker = str(tmp_path / "records")
    topic = open_topic(broker, "behavior")
    topic.send(lines(spark, "old", ""))
    open_topic(broker, "other").send(lines(spark, "elsewhere"))
    assert consume("late", start="latest") == []
    topic.send(lines(spark, "new"))
    assert consume("late", start="latest", echo=True, label="got") == ["new"]
    assert capsys.readouterr().out == "got> new\n"
    assert consume("early", start="earliest") == ["old", "", "new"]
    with pytest.raises(ValueError, match="start position"):
        consume("wrong", start="middle")


def test_broker_url_is_parsed_into_connector_options():
    # The hosts are placeholders; no connection is made.
    topic = open_topic("kafka://one.invalid:9092,two.invalid:9092", "clicks")
    assert isinstance(topic, KafkaTopic)
    assert topic.options("latest") == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "clicks",
        "startingOffsets": "latest",
    }


def test_records_round_trip_through_kafka_columns(spark):
    sent = to_kafka_columns(encode_records(lines(spark, "é", ""), "clicks"))
    assert sent.dtypes == [("topic", "string"), ("key", "binary"), ("value", "binary")]
    received = from_kafka_columns(
        sent.selectExpr("*", "3 as partition", "9L as offset", "now() as timestamp")
    )
    assert received.dtypes == table(spark, "behavior_topic", []).dtypes
    assert collect_sorted(received.drop("appended_at")) == [
        ("clicks", 3, 9, None, b""),
        ("clicks", 3, 9, None, "é".encode()),
    ]


def test_client_options_are_passed_to_reader_and_writer(spark, tmp_path):
    # The host and password are placeholders; the connector is never loaded.
    broker = "kafka://one.invalid:9092?ssl.key.password=not%26secret&minPartitions=9"
    client_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "one.invalid:9092",
        "kafka.ssl.key.password": "not&secret",
    }
    with mock.patch.object(DataFrameWriter, "save") as save:
        open_topic(broker, "clicks").send(lines(spark, "one"))
    assert save.call_args.kwargs == client_options | {"mode": "append"}
    with mock.patch.object(
        DataStreamReader, "load", side_effect=InterruptedError
    ) as load:
        with pytest.raises(InterruptedError):
            topics.drain_topic(
                spark, broker, str(tmp_path), topic="clicks", batch_limit=7
            )
    source_options = {
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "minPartitions": "9",
        "maxOffsetsPerTrigger": "7",
    }
    assert load.call_args.kwargs == client_options | source_options | {
        "kafka.group.id": "consumer-group"
    }
    assert "secret" not in repr(open_topic(broker, "clicks"))


def test_backlog_is_fully_consumed_in_ordered_batches_of_limited_size(
    spark, awkward_data
):
    delivered = collect_sorted(topics.drain_topic_backlog(spark, awkward_data))
    query = "SELECT partition_no, msg_offset, octet_length(msg_value) FROM behavior_topic WHERE topic = 'behavior'"
    assert_same_rows(
        [row[:3] for row in delivered],
        connect_duckdb(awkward_data).sql(query).fetchall(),
    )
    batch_sizes = Counter(batch_no for *_, batch_no in delivered)
    assert sorted(batch_sizes) == [1, 2, 3, 4] and max(batch_sizes.values()) == -(
        -len(delivered) // 4
    )
    partition_batches = [(partition, batch_no) for partition, *_, batch_no in delivered]
    assert partition_batches == sorted(partition_batches)


def test_each_consumer_group_resumes_from_its_own_offset(spark, tmp_path):
    def drain(**options):
        delivered = topics.drain_topic(
            spark, broker, str(tmp_path / "groups"), batch_limit=2, **options
        )
        return collect_sorted(delivered.selectExpr("string(msg_value)", "batch_no"))

    broker = str(tmp_path / "records")
    open_topic(broker, "behavior").send(lines(spark, "a", "b", "c"))
    assert drain(group="../late", start="latest") == []
    with mock.patch.object(
        topics.RecordConsumerJob, "show", side_effect=RuntimeError("planned crash")
    ):
        with pytest.raises(Exception, match="planned crash"):
            drain()
    assert drain() == [("a", 1), ("b", 1), ("c", 2)]
    open_topic(broker, "behavior").send(lines(spark, "d"))
    assert drain() == [("a", 1), ("b", 1), ("c", 2), ("d", 3)]
    assert drain(group="../late", start="latest") == [("d", 1)]
