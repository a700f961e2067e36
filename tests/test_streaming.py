"""Streaming tests that send input in multiple deliveries and restart the queries between them."""

import os
import time
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from uuid import uuid4

import pyarrow.csv
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, substring_index, udf

from curbline import cli
from curbline.functions.clock import HOUR
from curbline.models.linear import LinearModel, Term
from curbline.quality.rules import ReconciliationError
from curbline.rides.events import decode_messages
from curbline.rides.sql import DECODED
from curbline.schemas import MESSAGE_SCHEMA, RIDE_TRIP_SCHEMA, TAXI_TRIP_SCHEMA
from curbline.session import scoped_setting, run_concurrently
from curbline.sources.tables import (
    PartitionedTable,
    create_local_dataframe,
    stream_tree,
)
from curbline.sources.topics import FolderTopic
from curbline.streaming import (
    event_table,
    landing,
    monitoring,
    queries,
    sql,
    totals,
    trip_files,
    windows,
)
from curbline.streaming.consumer import Consumer, check_replay, summarize
from curbline.streaming.event_table import EventTable, Layout
from curbline.streaming.monitoring import report_late_rows, supervise
from curbline.streaming.reconciliation import reconcile_counts
from curbline.streaming.sinks import StreamingTable, Sink, processing_time_trigger
from tests import samples
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import (
    EDGE_CASE_MESSAGES,
    frame,
    parse_timestamp,
    message,
    ride,
    make_trip,
)

HARBOUR, HILL = "Harbour,North", "Hill,North"

DISTINCT_UUIDS_PER_HOUR = f"""
    WITH {DECODED}
    SELECT date_trunc('hour', broker_time) AS hour_start, count(*) AS message_count,
           count(DISTINCT uuid) AS distinct_events
    FROM decoded WHERE uuid IS NOT NULL GROUP BY 1"""


class FileBackedTopic:
    """A test topic that writes one Parquet file per delivery."""

    def __init__(self, spark, folder):
        self.topic = FolderTopic(spark, str(folder))
        self._deliveries = 0

    def deliver(self, *messages):
        """Append the messages to the topic and return a new stream of decoded events."""
        self._deliveries += 1
        samples.write_file(
            f"{self.topic.path}/{self._deliveries}.parquet", messages, MESSAGE_SCHEMA
        )
        return self.events()

    def events(self):
        return decode_messages(self.topic.stream())


@pytest.fixture
def feed(spark, tmp_path):
    return FileBackedTopic(spark, tmp_path / "topic")


@pytest.fixture
def sink(tmp_path):
    return Sink(str(tmp_path / "out"))


def delete_last_commit(sink):
    """Simulate a crash between writing a batch's output and committing it to the checkpoint."""
    commits_dir = Path(sink.folder, "checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.glob("[0-9]*") if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def decoded(spark, *messages):
    return decode_messages(frame(spark, messages, MESSAGE_SCHEMA))


def rejected_only(events, _, sink):
    outputs = landing.land_with_quarantine(events, sink)
    supervise(outputs.values())
    rejected = outputs["rejected"]
    return StreamingTable(
        rejected.query, lambda: rejected.read().drop("msg_key", "msg_value")
    )


def latest_only(events, _, sink):
    table = event_table.maintain_event_table(events, sink)
    return StreamingTable(table.query, lambda: table.read().drop("msg_partition"))


@contextmanager
def spoilt(paths):
    """Temporarily corrupt files to verify that the block neither reads nor overwrites them."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"spoilt")
    yield
    for path, content in original_contents.items():
        assert path.read_bytes() == b"spoilt"
        path.write_bytes(content)


def get_completed_stages(spark, action):
    """Run the action and return Spark's metrics for the stages it completed."""
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    java_context = sc._jsc.sc()
    java_context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        java_context.statusStore().lastStageAttempt,
        {n for j in jobs for n in j.stageIds},
    )
    return [stage for stage in stages if stage.numCompleteTasks()]


ORDER_INDEPENDENT_JOBS = {
    "decoded": (
        lambda events, _, sink: landing.land_events(events, sink),
        sql.STREAM_DECODE_EVENTS,
    ),
    "rejected": (rejected_only, sql.STREAM_MESSAGE_QUARANTINE),
    "distinct": (
        lambda events, _, sink: landing.land_distinct_events(events, sink),
        sql.STREAM_DEDUP_EVENTS,
    ),
    "latest": (latest_only, sql.STREAM_UPSERT_EVENTS),
    "counter": (
        lambda events, _, sink: totals.keep_ongoing_trips(events, sink),
        sql.STREAM_ONGOING_TRIPS,
    ),
    "balances": (totals.keep_zone_balances, sql.STREAM_ZONE_BALANCE),
    "estimates": (
        lambda events, _, sink: totals.keep_distinct_estimates(events, sink),
        DISTINCT_UUIDS_PER_HOUR,
    ),
}


@pytest.mark.parametrize("job", ORDER_INDEPENDENT_JOBS)
def test_output_is_unaffected_by_order_restarts_and_batch_replay(
    feed, zones, odd_dir, tmp_path, job
):
    (start_job, expected_sql), sink = ORDER_INDEPENDENT_JOBS[job], Sink(
        str(tmp_path / "out" / job)
    )
    start_job(feed.deliver(*EDGE_CASE_MESSAGES[1::2]), zones, sink).result()
    start_job(feed.deliver(*EDGE_CASE_MESSAGES[::2]), zones, sink).result()
    delete_last_commit(sink)
    assert_same_rows(
        start_job(feed.events(), zones, sink).result(), run_sql(odd_dir, expected_sql)
    )


def test_every_message_is_accepted_or_quarantined_with_raw_payload(feed, sink):
    outputs = landing.land_with_quarantine(feed.deliver(*EDGE_CASE_MESSAGES), sink)
    supervise(outputs.values())
    accepted_offsets = [
        offset for (offset,) in to_sorted_rows(outputs["accepted"].read(), "msg_offset")
    ]
    rejected_payloads = dict(
        to_sorted_rows(outputs["rejected"].read(), "msg_offset", "msg_value")
    )
    sent_payloads = {row["msg_offset"]: row["msg_value"] for row in EDGE_CASE_MESSAGES}
    assert sorted([*accepted_offsets, *rejected_payloads]) == sorted(sent_payloads)
    assert rejected_payloads.items() <= sent_payloads.items()


def test_distinct_uuids_are_estimated_within_two_percent(spark, medium_dir):
    exact_counts = run_sql(medium_dir, f"{DISTINCT_UUIDS_PER_HOUR} ORDER BY 1")
    _, message_counts, estimates = zip(
        *to_sorted_rows(queries.stream_distinct_events_approx(spark, medium_dir))
    )
    assert list(message_counts) == exact_counts["message_count"].to_pylist()
    assert list(estimates) == pytest.approx(
        exact_counts["distinct_events"].to_pylist(), rel=0.02
    )


def test_late_event_is_counted_only_in_open_windows(feed, zones, sink):
    def process_delivery(*messages):
        counts = windows.keep_zone_counts(feed.deliver(*messages), zones, sink)
        closed_windows = to_sorted_rows(counts.result(), "window_end", "event_count")
        return {end.minute: count for end, count in closed_windows}, report_late_rows(
            counts
        )

    assert process_delivery(
        message(1, 1, "08:00"), message(2, 2, "08:07", zone=999)
    ) == ({1: 1, 2: 1}, 0)
    assert process_delivery(
        message(3, 3, "08:00:59"), message(4, 4, "08:09:59.999", zone=999)
    ) == (
        {1: 1, 2: 1, 3: 2, 4: 2},
        2,
    )


def test_each_delivery_is_announced_once_with_ties_broken_by_earliest_window(
    feed, zones, sink
):
    tied_messages = [
        message(1, 1, "08:00", zone=2),
        message(2, 2, "08:00"),
        message(3, 3, "09:00", zone=2),
    ]
    windows.keep_announcements(feed.deliver(*tied_messages), zones, sink).result()
    later_messages = [
        message(4, 4, "09:00", zone=2),
        message(5, 5, "10:00", kind="dropoff"),
    ]
    windows.keep_announcements(feed.deliver(*later_messages), zones, sink).result()
    delete_last_commit(sink)
    announcements_df = windows.keep_announcements(feed.events(), zones, sink).result()
    assert to_sorted_rows(
        announcements_df,
        "delivery",
        "event_type",
        "window_start",
        "location",
        "event_count",
    ) == [
        (1, "pickup", parse_timestamp("07:56"), HARBOUR, 1),
        (2, "pickup", parse_timestamp("08:56"), HILL, 2),
    ]


def stream_backlog(feed, *deliveries):
    """Write all deliveries up front and return a stream that reads one per micro-batch."""
    for file_number, messages in enumerate(deliveries, start=1):
        feed.deliver(*messages)
        os.utime(
            f"{feed.topic.path}/{file_number}.parquet",
            (1e9 + file_number, 1e9 + file_number),
        )
    return decode_messages(FolderTopic(feed.topic.spark, feed.topic.path, 1).stream())


@pytest.mark.parametrize("restarts", [False, True])
def test_deliveries_are_numbered_sequentially(feed, zones, sink, restarts):
    deliveries = [
        [message(n, n, f"0{n}:00"), message(n + 10, n + 10, f"0{n}:30")]
        for n in (1, 2, 3)
    ]
    streams = (
        (feed.deliver(*delivery) for delivery in deliveries)
        if restarts
        else [stream_backlog(feed, *deliveries)]
    )
    for events in streams:
        announcements_df = windows.keep_announcements(events, zones, sink).result()
    assert to_sorted_rows(announcements_df, "delivery") == [(1,), (2,), (3,)]
    assert len(list(Path(sink.table).glob("batch_id=*"))) == 3


def test_late_event_is_counted_until_window_is_emitted(
    spark, feed, zones, sink, monkeypatch
):
    # The first micro-batch advances the watermark past the windows; the second emits them.
    late_deliveries = [[message(n, n, "08:00", sent="09:01")] for n in range(3, 9)]
    events = stream_backlog(
        feed, [message(1, 1, "08:00"), message(2, 2, "09:00")], *late_deliveries
    )
    monkeypatch.setattr(monitoring, "_POLL_SECONDS", 0.02)
    with scoped_setting(spark, "spark.sql.streaming.numRecentProgressUpdates", "5"):
        counts = windows.keep_zone_counts(events, zones, sink)
        assert report_late_rows(counts) == 5 * (len(late_deliveries) - 1)
    assert to_sorted_rows(counts.read(), "event_count") == [(2,)] * 5


def test_city_counts_restore_open_windows_after_restart(feed, sink):
    windows.keep_city_counts(
        feed.deliver(message(1, 1), message(2, 2, "08:07")), sink
    ).result()
    later_messages = [
        message(3, 3, "08:04", zone=None, kind="dropoff"),
        message(4, 4, "08:10"),
    ]
    windows.keep_city_counts(feed.deliver(*later_messages), sink).result()
    delete_last_commit(sink)
    counts_df = windows.keep_city_counts(feed.events(), sink).result()
    expected = [
        (parse_timestamp(f"08:0{end}"), 1, int(end == 5)) for end in range(1, 6)
    ]
    assert to_sorted_rows(counts_df, "window_end", "pickups", "dropoffs") == expected


def test_surges_resume_and_recompute_only_affected_hours(spark, feed, sink):
    def start_job(events):
        return totals.keep_surges(
            events, frame(spark, historical_rides, RIDE_TRIP_SCHEMA), sink
        )

    historical_rides = [
        ride(f"2024-09-03 0{hour}:30", None, origin=2) for hour in (7, 8, 9)
    ] * 8
    first_delivery = [
        message(n, n, ts)
        for n, ts in enumerate(["07:10"] * 5 + ["08:10"] * 5 + ["09:10"])
    ]
    assert start_job(feed.deliver(*first_delivery)).result().count() == 2
    earliest_partition = min(path.name for path in Path(sink.table).glob("period=*"))
    # Pickups in another zone cancel the 08:00 surge, and a new surge appears at 09:00.
    second_delivery = [
        *[message(20, 20, "08:20", zone=2)] * 13,
        *[message(21, 21, "09:20")] * 8,
    ]
    with spoilt(Path(sink.folder).glob(f"*/{earliest_partition}/part-*")):
        start_job(feed.deliver(*second_delivery)).result()
    delete_last_commit(sink)
    assert to_sorted_rows(
        start_job(feed.events()).result(), "hour_start", "location_id", "pickups"
    ) == [
        (parse_timestamp("07:00"), 1, 5),
        (parse_timestamp("09:00"), 1, 9),
    ]


@pytest.mark.parametrize(
    "start", [totals.keep_distinct_estimates, landing.land_distinct_events]
)
def test_batch_does_not_read_or_rewrite_other_hour_partitions(feed, sink, start):
    start(feed.deliver(message(1, "a", "07:00")), sink).result()
    with spoilt(Path(sink.table).glob("*period=*/part-*")):
        table = start(feed.deliver(message(2, "b", "08:00")), sink)
        supervise([table])
    assert table.read().count() == 2


def test_reconciliation_raises_on_unexplained_count_mismatch(spark, feed, zones, sink):
    messages = [
        message(1, "a"),
        message(2, "a"),
        message(3, None),
        message(4, "b", "08:06"),
    ]
    published_df = windows.keep_zone_counts(
        feed.deliver(*messages), zones, sink
    ).result()
    log_df = decoded(spark, *messages, message(5, "c", sent="08:07"))
    log_df = log_df.withColumn("delivery", (col("msg_offset") > 4).cast("int"))
    report_df = reconcile_counts(
        published_df, log_df.filter("msg_offset IN (2, 4, 5)"), log_df, zones
    )
    assert to_sorted_rows(report_df) == [
        (parse_timestamp("07:56"), 1, "pickup", 3, 2, 1, 1, 1)
    ]
    with pytest.raises(ReconciliationError, match="1 window counts"):
        reconcile_counts(
            published_df.limit(0),
            log_df.filter("msg_offset IN (2, 4, 5)"),
            log_df,
            zones,
        )


def make_first_window_counts(spark, event_count):
    """Build published counts with a single row: zone 1 pickups in the 07:56-08:01 window."""
    window_fields = "window_start timestamp, window_end timestamp"
    schema = f"{window_fields}, location_id int, event_type string, event_count long"
    row = (parse_timestamp("07:56"), parse_timestamp("08:01"), 1, "pickup", event_count)
    return create_local_dataframe(spark, [row], schema)


def test_reconciliation_reads_each_message_once(spark, feed, zones):
    read_count = spark.sparkContext.accumulator(0)

    @udf("int")
    def count_read(_):
        read_count.add(1)
        return 1

    messages = [message(1, "a"), message(2, "a"), message(3, "b", "08:06")]
    feed.deliver(*messages)
    log_df = decode_messages(feed.topic.read())
    # Mark the UDF as nondeterministic so the optimizer does not duplicate it into filters.
    log_df = log_df.withColumn(
        "delivery", count_read.asNondeterministic()("msg_offset")
    )
    report_df = reconcile_counts(
        make_first_window_counts(spark, 2), decoded(spark, *messages[1:]), log_df, zones
    )
    assert to_sorted_rows(report_df) == [
        (parse_timestamp("07:56"), 1, "pickup", 2, 1, 0, 0, 1)
    ]
    assert read_count.value == len(messages)


def test_reconciliation_handles_malformed_duplicate_and_empty_input(spark, zones):
    def reconcile(live_count, deduplicated_messages, messages):
        log_df = decoded(spark, *messages).withColumn("delivery", lit(1))
        published_df = make_first_window_counts(spark, live_count)
        deduplicated_df = decoded(spark, *deduplicated_messages)
        return to_sorted_rows(
            reconcile_counts(published_df, deduplicated_df, log_df, zones)
        )

    # A message with an unknown zone advances the watermark; one with a null zone or type does not.
    deduplicated_messages = [message(1, ""), message(2, "b", "08:06:59", zone=999)]
    deduplicated_messages += [
        message(3, "c", "09:00", zone=None),
        message(4, "d", "09:00", kind=None),
    ]
    messages = [
        *deduplicated_messages,
        message(5, None),
        message(6, "c"),
        samples.make_raw_message(7, None),
    ]
    assert reconcile(3, deduplicated_messages, messages) == [
        (parse_timestamp("07:56"), 1, "pickup", 3, 1, 0, 1, 1)
    ]
    with pytest.raises(ReconciliationError, match="1 window counts"):
        reconcile(4, deduplicated_messages, [*messages, deduplicated_messages[0]])
    assert reconcile(3, [], []) == []


@pytest.mark.parametrize("periods", [3, 30])
def test_merge_io_is_independent_of_table_size(spark, tmp_path, periods):
    def decode_with_hints(*messages):
        first_period = substring_index("uuid", "/", 1).cast("long")
        hints = {"arrival_period": first_period, "key_changed": lit(False)}
        return decoded(spark, *messages).withColumns(hints)

    table = EventTable(spark, str(tmp_path))
    history = [
        message(n, f"{p}/{n}", zone=n % 2) for p in range(periods) for n in range(10)
    ]
    table.merge(decode_with_hints(*history))
    existing_files = set(tmp_path.glob("arrival_period=*/*/part-*"))
    with spoilt(
        existing_files - set(tmp_path.glob("arrival_period=1/message_key=1/part-*"))
    ):
        table.merge(decode_with_hints(message(50, "1/3"), message(51, f"{periods}/0")))

    new_files = set(tmp_path.glob("arrival_period=*/*/part-*")) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 5 + 1
    assert table.read().count() == len(history) + 1


def test_upsert_finds_uuid_in_first_arrival_period_under_any_key(feed, sink):
    def process_delivery(*messages):
        time.sleep(1)
        table = event_table.maintain_event_table(
            feed.deliver(*messages), sink, layout=Layout(1)
        )
        supervise([table])
        return set(Path(sink.table).glob("arrival_period=*/*/part-*")), table

    first_files, _ = process_delivery(message(1, "moves"), message(2, "stays", zone=5))
    with spoilt(process_delivery(message(3, "bystander"))[0] - first_files):
        _, table = process_delivery(
            message(4, "moves", zone=2), message(5, "stays", zone=5)
        )
    assert to_sorted_rows(table.read(), "uuid", "msg_offset") == [
        ("bystander", 3),
        ("moves", 4),
        ("stays", 5),
    ]


def test_stream_without_checkpoint_rejects_non_empty_table(spark, feed, sink):
    EventTable(spark, sink.table).merge(decoded(spark, message(1, "a")))
    with pytest.raises(ValueError, match="holds events"):
        event_table.maintain_event_table(feed.deliver(message(2, "a")), sink)


def test_tie_across_topic_partitions_resolves_consistently_in_new_session(
    spark, feed, sink
):
    first_delivery = [
        message(9, "a", msg_partition=0),
        message(1, "b", zone=2, msg_partition=1),
    ]
    second_delivery = [
        message(2, "a", zone=2, msg_partition=1),
        message(10, "b", msg_partition=0),
    ]
    for delivery in (first_delivery, second_delivery):
        event_table.maintain_event_table(
            feed.deliver(*delivery), sink, "partitioned_events"
        ).result()
    result_df = spark.newSession().table("partitioned_events")
    assert to_sorted_rows(result_df, "uuid", "msg_partition", "location_id") == [
        ("a", 1, 2),
        ("b", 1, 2),
    ]


def test_surge_must_exceed_three_times_expected_pickups(spark):
    historical_rides_df = frame(
        spark, [ride("2024-09-03 08:30", None, origin=2)] * 8, RIDE_TRIP_SCHEMA
    )
    zone_counts = [(1, 6), (2, 5), (3, 7)]
    live_counts_df = create_local_dataframe(
        spark,
        [(parse_timestamp("08:00"), *zone_count) for zone_count in zone_counts],
        "hour_start timestamp, location_id int, pickups long",
    )
    surges_df = totals.find_surges(
        live_counts_df, totals.usual_pickups(historical_rides_df)
    )
    assert to_sorted_rows(surges_df) == [(parse_timestamp("08:00"), 3, 7, 2.0)]


def test_key_change_moves_event_to_new_partition_and_updates_catalog(spark, tmp_path):
    table = EventTable(spark, str(tmp_path), "moving_events")
    table.open()
    table.merge(decoded(spark, message(1, "a"), message(2, "b", zone=5)))
    assert spark.table("moving_events").count() == 2
    unaffected_files = set(tmp_path.glob("*/message_key=5/part-*"))

    table.merge(
        decoded(spark, message(3, "a", zone=2), message(4, "b", zone=6, sent="07:00"))
    )

    assert to_sorted_rows(spark.table("moving_events"), "uuid", "message_key") == [
        ("a", "2"),
        ("b", "5"),
    ]
    assert unaffected_files and unaffected_files == set(
        tmp_path.glob("*/message_key=5/part-*")
    )


def test_new_events_are_appended_until_their_partition_is_compacted(spark, tmp_path):
    table = EventTable(spark, str(tmp_path), layout=Layout(HOUR, by_key=False))
    seen_files = set()
    for batch in range(3):
        table.merge(decoded(spark, *[message(i, f"{batch}/{i}") for i in range(8)]))
        assert seen_files < set(tmp_path.glob("arrival_period=*/part-*"))
        seen_files = set(tmp_path.glob("arrival_period=*/part-*"))

    table.compact(table.merge(decoded(spark, message(9, "last"))))

    assert len(list(tmp_path.glob("arrival_period=*/part-*"))) < len(seen_files) / 2
    assert table.read().select("uuid").distinct().count() == table.read().count() == 25


def test_rewrite_reads_only_partitions_with_superseded_rows(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.merge(decoded(spark, message(1, "a"), message(2, "b", zone=5)))
    (unaffected_file,) = tmp_path.glob("*/message_key=5/part-*")
    original_content = unaffected_file.read_bytes()

    # Corrupt the file after the UUID lookup so that any further read of it fails.
    table.merge(
        decoded(spark, message(3, "a", zone=2)),
        lambda _: unaffected_file.write_bytes(b"spoilt"),
    )

    unaffected_file.write_bytes(original_content)
    assert to_sorted_rows(table.read(), "uuid", "location_id") == [("a", 2), ("b", 5)]


def test_lookup_scans_table_once_and_writes_small_snapshot_to_one_file(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.merge(decoded(spark, *[message(n, n, zone=n % 8) for n in range(40)]))
    uuids_df = create_local_dataframe(
        spark, [(str(n),) for n in range(8)], "uuid string"
    )

    def run_lookup():
        with event_table._snapshot_stored_rows(table.read(), uuids_df) as snapshot_df:
            snapshot_files.extend(snapshot_df.inputFiles())

    snapshot_files = []
    assert (
        sum(stage.inputRecords() for stage in get_completed_stages(spark, run_lookup))
        == 40
    )
    assert len(snapshot_files) == 1


def test_change_feed_handles_null_keys_duplicates_and_emptied_partitions(
    spark, feed, sink
):
    table = EventTable(spark, f"{sink.folder}/events")
    deliveries = [
        [*[message(1, "", zone=None)] * 2, message(2, None)],
        [message(3, "", zone=2), message(4, "b", zone=2)],
        [message(5, None)],
        [message(6, "", zone=None)],
    ]
    for delivery in deliveries:
        changes_df = event_table.keep_change_feed(
            feed.deliver(*delivery), table, sink
        ).result()
    assert to_sorted_rows(
        changes_df, "delivery", "uuid", "change_type", "previous_offset"
    ) == [
        (1, "", "insert", None),
        (2, "", "update", 1),
        (2, "b", "insert", None),
        (4, "", "update", 3),
    ]
    assert to_sorted_rows(table.read(), "uuid", "location_id") == [("", None), ("b", 2)]


def test_merge_uses_broadcast_anti_join_for_few_superseded_rows(
    spark, tmp_path, monkeypatch, capsys
):
    table = EventTable(spark, str(tmp_path))
    table.merge(decoded(spark, message(1, "a"), message(2, "b")))
    monkeypatch.setattr(
        PartitionedTable, "rewrite", lambda _, df, *_args, **_kwargs: df.explain()
    )
    with scoped_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        table.merge(decoded(spark, message(3, "a", zone=2)))
    (join_line,) = [
        line for line in capsys.readouterr().out.splitlines() if "LeftAnti" in line
    ]
    assert "BroadcastHashJoin" in join_line


def test_catch_up_resumes_live_run_and_snapshots_state_without_changelog(feed, sink):
    def list_state_files(pattern):
        return {
            path.name for path in Path(sink.checkpoint).glob(f"state/0/*/{pattern}")
        }

    live_sink = Sink(sink.folder, processing_time_trigger("200 milliseconds"))
    live_table = event_table.maintain_event_table(
        feed.deliver(message(1, "a"), message(2, "b")), live_sink
    )
    try:
        live_table.query.processAllAvailable()
    finally:
        live_table.query.stop()
    result_df = event_table.maintain_event_table(
        feed.deliver(message(3, "a", zone=2)), sink
    ).result()

    assert to_sorted_rows(result_df, "uuid", "location_id") == [("a", 2), ("b", 1)]
    assert (list_state_files("*.changelog"), list_state_files("2.zip")) == (
        {"1.changelog"},
        {"2.zip"},
    )


def test_merge_tolerates_cache_eviction(spark, tmp_path):
    table = EventTable(spark, str(tmp_path))
    table.merge(decoded(spark, message(1, "a"), message(2, "b", sent="09:00")))
    updates_df = decoded(
        spark, message(3, "a", zone=2), message(4, "b", zone=2), message(5, "c")
    )
    table.merge(updates_df, on_changes=lambda _: spark.catalog.clearCache())
    assert to_sorted_rows(table.read(), "uuid", "msg_offset") == [
        ("a", 3),
        ("b", 2),
        ("c", 5),
    ]


@pytest.mark.parametrize("step", ["append", "announce"])
def test_retry_completes_merge_that_failed_after_rewrite(
    spark, tmp_path, monkeypatch, step
):
    table = EventTable(spark, str(tmp_path), f"events_before_{step}")
    table.open()
    table.merge(decoded(spark, message(1, "a")))
    updates_df = decoded(spark, message(2, "a", zone=2))

    def fail(*_):
        raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(PartitionedTable, step, fail)
        table.merge(updates_df)
    table.merge(updates_df)

    assert to_sorted_rows(spark.table(table.name), "uuid", "location_id") == [("a", 2)]


def test_merge_failure_during_partition_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    table = EventTable(spark, str(tmp_path))
    table.merge(decoded(spark, message(1, "a"), message(2, "bystander")))
    updates_df = decoded(spark, message(3, "a", zone=2))

    def clear_partition_and_fail(*_, **_kwargs):
        for path in tmp_path.glob("*/message_key=1/*"):
            path.unlink()
        raise OSError("connection lost")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(PartitionedTable, "replace", clear_partition_and_fail)
        table.merge(updates_df)
    table.merge(updates_df)

    assert to_sorted_rows(table.read(), "uuid", "location_id") == [
        ("a", 2),
        ("bystander", 1),
    ]


@pytest.mark.parametrize("failures, attempts", [(0, 1), (6, 7), (7, 7)])
def test_failed_write_is_retried_six_times(failures, attempts):
    calls = []

    def flaky_write():
        calls.append(None)
        if len(calls) <= failures:
            raise OSError("try again")

    if failures < attempts:
        event_table.with_retries(flaky_write, first_pause=0)
    else:
        with pytest.raises(OSError):
            event_table.with_retries(flaky_write, first_pause=0)
    assert len(calls) == attempts


def test_batch_replay_is_idempotent_for_table_and_change_feed(
    spark, feed, sink, tmp_path
):
    table = EventTable(spark, str(tmp_path / "events"))
    first_delivery = [
        message(1, "a"),
        message(2, "b", zone=None),
        message(3, "c", sent="09:00"),
    ]
    event_table.keep_change_feed(feed.deliver(*first_delivery), table, sink).result()
    second_delivery = [
        message(4, "a", zone=2),
        message(5, "b", zone=None),
        message(6, "c", zone=7),
    ]
    event_table.keep_change_feed(
        feed.deliver(*second_delivery, message(7, "d")), table, sink
    ).result()
    delete_last_commit(sink)

    changes_df = event_table.keep_change_feed(feed.events(), table, sink).result()

    assert to_sorted_rows(changes_df.drop("event_type", "event_time")) == [
        (1, "a", "insert", 1, 1, None, None),
        (1, "b", "insert", 2, None, None, None),
        (1, "c", "insert", 3, 1, None, None),
        (2, "a", "update", 4, 2, 1, 1),
        (2, "b", "resend", 5, None, 2, None),
        (2, "c", "resend", 3, 1, 3, 1),
        (2, "d", "insert", 7, 1, None, None),
    ]
    assert to_sorted_rows(table.read(), "uuid", "msg_offset") == [
        ("a", 4),
        ("b", 5),
        ("c", 3),
        ("d", 7),
    ]


def test_consumer_resumes_and_records_health_metrics(
    spark, feed, zones, tmp_path, capsys
):
    feed.deliver(
        message(1, "a", "08:00"), message(2, "a", "08:00"), message(3, "b", "09:00")
    )
    feed.deliver(message(4, "c", "09:01", kind="dropoff"))
    topic = FolderTopic(spark, feed.topic.path, files_per_batch=1)
    consumer = Consumer(
        topic, zones, str(tmp_path / "out"), "resumed_events", echo=True
    )
    consumer.run(until_caught_up=True)
    assert HARBOUR in capsys.readouterr().out
    feed.deliver(message(5, "d", "08:00", sent="09:02"))
    health_rows = to_sorted_rows(consumer.run(until_caught_up=True).health)

    tables = consumer.run(until_caught_up=True)

    assert to_sorted_rows(summarize(tables)) == [
        ("dropoff", 1, 3, None, None, None),
        ("pickup", 3, 3, parse_timestamp("07:56"), HARBOUR, 2),
    ]
    assert spark.table("resumed_events").count() == 4
    assert to_sorted_rows(tables.health) == health_rows
    board_health_df = tables.health.filter("output = 'board' AND input_rows > 0")
    assert to_sorted_rows(
        board_health_df, "batch_id", "input_rows", "backlog_rows", "late_rows_dropped"
    ) == [
        (0, 3, 1, 0),
        (1, 1, 0, 0),
        (3, 1, 0, 5),
    ]
    input_totals_df = tables.health.groupBy("output").agg(F.sum("input_rows"))
    assert to_sorted_rows(input_totals_df) == [
        ("board", 5),
        ("counter", 5),
        ("events", 5),
    ]
    assert tables.health.filter("input_rows > 0 AND delay_seconds IS NULL").count() == 0
    with pytest.raises(ReconciliationError, match="1 events differ"):
        check_replay(topic.read(), tables)


def test_backlog_counts_malformed_and_duplicate_messages_from_metadata(spark, feed):
    feed.deliver()
    original_conf = spark.conf.getAll
    assert feed.topic.backlog_meter()(None, 0) == 0
    feed.deliver(*[message(1, "a"), samples.make_raw_message(2, None, key=None)] * 50)
    stages = get_completed_stages(spark, feed.topic.backlog_meter)
    assert feed.topic.backlog_meter()(None, 1) == 99
    # A row count read from a Parquet footer is reported as one input record.
    assert sum(stage.inputRecords() for stage in stages) == 1
    assert spark.conf.getAll == original_conf


def test_failure_of_one_output_stops_the_consumer(
    spark, feed, zones, tmp_path, monkeypatch
):
    def fail(*_, **_kwargs):
        raise ValueError("broken output")

    monkeypatch.setattr(EventTable, "merge", fail)
    feed.deliver(message(1, "a"))
    with pytest.raises(StreamingQueryException, match="broken output"):
        Consumer(feed.topic, zones, str(tmp_path / "out"), "failing_events").run()
    assert spark.streams.active == []


def test_health_log_records_batches_completed_before_failure(
    spark, feed, sink, tmp_path
):
    def fail_in_second_batch(batch_df, batch_id):
        if batch_df.count() and batch_id == 1:
            raise ValueError("broken output")

    feed.deliver(message(1, "a"))
    feed.deliver(message(2, "b"))
    topic = FolderTopic(spark, feed.topic.path, files_per_batch=1)
    health_log = monitoring.HealthLog(spark, str(tmp_path / "health"), topic)
    output = StreamingTable(
        sink.for_each_batch(topic.stream(), fail_in_second_batch), topic.read
    )
    with pytest.raises(StreamingQueryException, match="broken output"):
        supervise([output], lambda: health_log.record({"output": output}))
    assert to_sorted_rows(
        health_log.read(), "batch_id", "input_rows", "backlog_rows"
    ) == [(0, 1, 1)]


def test_failed_batch_preserves_previous_snapshot(feed, sink):
    def start_job(events):
        count_check = assert_true(col("count") < 2, "made to fail").isNull()
        return sink.keep_current(
            events.groupBy().count(), lambda df: df.filter(count_check)
        )

    table = start_job(feed.deliver(message(1, "a")))
    table.result()
    with pytest.raises(StreamingQueryException, match="made to fail"):
        start_job(feed.deliver(message(2, "b"))).result()
    assert to_sorted_rows(table.read()) == [(1,)]


def test_running_stream_picks_up_new_messages(feed, tmp_path):
    sink = Sink(str(tmp_path / "out"), processing_time_trigger("200 milliseconds"))
    counter = totals.keep_ongoing_trips(feed.deliver(message(1, "a")), sink)
    try:
        counter.query.processAllAvailable()
        samples.write_file(tmp_path / "next.parquet", [message(2, "b")], MESSAGE_SCHEMA)
        (tmp_path / "next.parquet").rename(f"{feed.topic.path}/next.parquet")
        time.sleep(0.5)
        counter.query.processAllAvailable()
        assert to_sorted_rows(counter.read()) == [(2, 0, 2)]
    finally:
        counter.query.stop()


@pytest.mark.parametrize("job", ["counter", "balances"])
def test_concurrent_reads_of_running_total_succeed_and_are_monotonic(
    feed, zones, tmp_path, job
):
    events = stream_backlog(feed, *[[message(n, n)] for n in range(8)])
    table = ORDER_INDEPENDENT_JOBS[job][0](events, zones, Sink(str(tmp_path / "out")))
    observed_totals = []
    while table.query.isActive:
        observed_totals.append(
            sum(pickups for (pickups,) in to_sorted_rows(table.read(), "pickups"))
        )
    assert observed_totals == sorted(observed_totals) and len(set(observed_totals)) > 2
    assert to_sorted_rows(table.result(), "pickups") == [(8,)]


def test_expired_snapshots_are_deleted(feed, tmp_path):
    sink = Sink(
        f"{tmp_path}/out", state_partitions=2, state_store="rocksdb", snapshot_seconds=0
    )
    events = stream_backlog(feed, *[[message(n, n)] for n in range(3)])
    assert to_sorted_rows(
        sink.keep_current(events.groupBy("location_id").count()).result()
    ) == [(1, 3)]
    assert [path.name for path in Path(sink.table).iterdir()] == ["batch_id=2"]
    assert len(list(Path(sink.checkpoint).glob("state/0/*/1.changelog"))) == 2


def test_late_trip_file_updates_earlier_month(spark, zones, sink, tmp_path):
    def process_trip_file(filename, *trips):
        samples.write_file(tmp_path / "trips" / filename, trips, TAXI_TRIP_SCHEMA)
        stream = stream_tree(spark, str(tmp_path / "trips"), TAXI_TRIP_SCHEMA)
        profiles_df = trip_files.maintain_tip_profiles(stream, zones, sink).result()
        return to_sorted_rows(profiles_df, "pickup_month", "trips", "median_tip")

    assert process_trip_file("05.parquet", make_trip(tip_amount=1.0)) == [
        ("2024-05", 1, 1.0)
    ]
    assert process_trip_file(
        "later/06.parquet", make_trip("2024-06-01 10:00"), make_trip(tip_amount=4.0)
    ) == [
        ("2024-05", 2, 2.5),
        ("2024-06", 1, 2.0),
    ]

    samples.write_file(
        tmp_path / "trips/more.parquet",
        [make_trip("2024-06-02 10:00")],
        TAXI_TRIP_SCHEMA,
    )
    with spoilt(Path(sink.folder).glob("*/period=202405/part-*")):
        stream = stream_tree(spark, str(tmp_path / "trips"), TAXI_TRIP_SCHEMA)
        supervise([profiles := trip_files.maintain_tip_profiles(stream, zones, sink)])
    assert to_sorted_rows(profiles.read(), "pickup_month", "trips") == [
        ("2024-05", 2),
        ("2024-06", 2),
    ]


def test_saved_model_scores_each_arriving_trip_once(spark, zones, sink, tmp_path):
    terms = [
        ("intercept", None, 1.0),
        ("trip_distance", None, 0.5),
        ("pulocation", HARBOUR, 0.25),
    ]
    model_path = str(tmp_path / "model")
    LinearModel(
        tuple(Term(feature, label, 1, coef) for feature, label, coef in terms)
    ).save(spark, model_path)

    def process_trip_file(filename, *trips):
        samples.write_file(tmp_path / "trips" / filename, trips, TAXI_TRIP_SCHEMA)
        stream = stream_tree(spark, str(tmp_path / "trips"), TAXI_TRIP_SCHEMA)
        predictions = trip_files.maintain_tip_predictions(
            stream, zones, model_path, date(2024, 5, 1), sink
        )
        return to_sorted_rows(predictions.result(), "pulocation", "prediction")

    assert process_trip_file(
        "a.parquet", make_trip(), make_trip("2024-04-30 23:59")
    ) == [(HARBOUR, 2.25)]
    assert process_trip_file("b.parquet", make_trip(pulocationid=2)) == [
        (HARBOUR, 2.25),
        (HILL, None),
    ]


def test_cli_replay_and_consume_match_backfill(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    pyarrow.csv.write_csv(samples.ZONES, tmp_path / "zones.csv")
    ride_args = f"--rides {odd_dir}/ride_trips.parquet --day 2024-3-10"
    topic_args = f"--topic {tmp_path}/log"

    cli.main(f"backfill {ride_args} --output {tmp_path}/history".split())
    cli.main(f"replay {ride_args} {topic_args}".split())
    output_args = f"--output {tmp_path}/live --table-name replayed_events"
    cli.main(
        f"consume {topic_args} --zones {tmp_path}/zones.csv {output_args} --until-caught-up".split()
    )

    stored_rows = to_sorted_rows(spark.table("replayed_events"), "uuid", "location_id")
    assert stored_rows == to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/history"), "uuid", "location_id"
    )
    assert len(stored_rows) == 2


def test_cli_follow_runs_every_streaming_job(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    pyarrow.csv.write_csv(samples.ZONES, tmp_path / "zones.csv")
    args_by_input = {
        "events": f"--topic {odd_dir}/ride_messages.parquet",
        "event_table": "--table-name followed_events --no-by-key",
        "zones": f"--zones {tmp_path}/zones.csv",
        "rides": f"--rides {odd_dir}/ride_trips.parquet",
    }

    def run_and_check_job(job):
        input_args = " ".join(args_by_input[name] for name in cli.STREAMS[job][1])
        cli.main(
            f"follow {job} {input_args} --output {tmp_path}/{job} --until-caught-up".split()
        )
        # The sample is too small to trigger a surge, so check that job's totals instead.
        output_subdir = "totals" if job == "surges" else "table"
        assert list((tmp_path / job).glob(f"**/{output_subdir}/**/part-*"))
        assert list((tmp_path / job).glob("health/epoch_hour=*/part-*"))

    run_concurrently(spark, run_and_check_job, cli.STREAMS)

    balances_df = spark.read.parquet(
        Sink(f"{tmp_path}/zone-balances").newest_snapshot(spark)
    )
    assert_same_rows(balances_df, run_sql(odd_dir, sql.STREAM_ZONE_BALANCE))
    assert spark.table("followed_events").count() == len(
        run_sql(odd_dir, sql.STREAM_UPSERT_EVENTS)
    )


def test_cli_profiles_and_scores_trip_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    pyarrow.csv.write_csv(samples.ZONES, tmp_path / "zones.csv")
    samples.write_file(
        tmp_path / "trips/a.parquet",
        [make_trip(), make_trip("2024-04-30 10:00")],
        TAXI_TRIP_SCHEMA,
    )
    LinearModel((Term("intercept", None, 1, 1.5),)).save(spark, f"{tmp_path}/model")
    input_args = (
        f"--trips {tmp_path}/trips --zones {tmp_path}/zones.csv --first-day 2024-5-1"
    )
    common_args = f"{input_args} --until-caught-up --output {tmp_path}"

    cli.main(f"profile-tips {common_args}/profiles".split())
    cli.main(f"score-tips {common_args}/scores --model {tmp_path}/model".split())

    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/profiles/table"), "trips"
    ) == [(1,)]
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/scores/table"), "prediction"
    ) == [(1.5,)]
