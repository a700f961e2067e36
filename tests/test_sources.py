import os
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming.listener import SourceProgress
from pyspark.sql.types import StructType

from curbline.schemas import MESSAGE_SCHEMA, TAXI_TRIP_SCHEMA
from curbline.session import scoped_setting, new_scratch_path
from curbline.sources.dataset import Dataset
from curbline.sources.drift import MissingColumnError, read_tree_with_schema_drift
from curbline.sources.tables import (
    AppendTally,
    PartitionedTable,
    read_tree,
    create_local_dataframe,
    stream_tree,
    temporary_table,
)
from curbline.sources.topics import FolderTopic, KafkaTopic
from curbline.sources.zones import read_zone_csv
from curbline.streaming.sinks import Sink
from tests import samples
from tests.comparing import assert_same_rows, to_sorted_rows

OUTGOING_SCHEMA = "slice int, msg_key binary, msg_value binary, broker_time timestamp"


def make_outgoing_messages(spark, slices):
    rows = [
        (n, b"k", f"{n}/{i}".encode(), samples.parse_timestamp("08:00"))
        for i, n in enumerate(slices)
    ]
    return create_local_dataframe(spark, rows, OUTGOING_SCHEMA)


def test_zone_csv_preserves_text_and_drops_invalid_integer_ids(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        '"LocationID","Borough","Zone","service_zone"\n'
        '1,North,"Mill, ""Old""",x\n'
        " 2,North, Hill \\ ,x\n"
        '003,,"two\nlines",x\n'
        "4,,,x\n"
        "1.5,a,b,x\n2147483648,a,b,x\ntbd,a,b,x\n"
    )
    assert to_sorted_rows(
        read_zone_csv(spark, str(path)), "location_id", "location"
    ) == [
        (1, 'Mill, "Old",North'),
        (2, " Hill \\ ,North"),
        (3, "two\nlines"),
        (4, ""),
    ]


def test_dataset_reads_zone_lookup_from_csv(spark, tmp_path, zones):
    pyarrow.csv.write_csv(samples.ZONES, tmp_path / "taxi_zones.csv")
    assert_same_rows(Dataset(spark, str(tmp_path)).zones(), zones)


def test_read_tree_finds_files_recursively(spark, tmp_path):
    for path in ("top.parquet", "2024/05/a.parquet", "year=2023/deep/er/b.parquet"):
        samples.write_file(tmp_path / path, [samples.make_trip()], TAXI_TRIP_SCHEMA)
    assert read_tree(spark, str(tmp_path), TAXI_TRIP_SCHEMA).count() == 3


def test_stream_ingests_new_file_with_old_modification_time(spark, tmp_path):
    def ingest_and_count_trips():
        trips_df = stream_tree(spark, str(tmp_path / "trips"), TAXI_TRIP_SCHEMA)
        return Sink(str(tmp_path / "out")).append(trips_df).result().count()

    samples.write_file(
        tmp_path / "trips/new.parquet", [samples.make_trip()], TAXI_TRIP_SCHEMA
    )
    assert ingest_and_count_trips() == 1
    samples.write_file(
        tmp_path / "trips/restored.parquet", [samples.make_trip()], TAXI_TRIP_SCHEMA
    )
    os.utime(tmp_path / "trips/restored.parquet", (1e9, 1e9))
    assert ingest_and_count_trips() == 2


@pytest.mark.parametrize("int96", [False, True])
def test_timezone_aware_timestamps_are_read_as_naive_utc(spark, tmp_path, int96):
    trips = samples.arrow(samples.EDGE_CASE_TRIPS, TAXI_TRIP_SCHEMA)
    utc_timestamps = trips[0].cast(pa.timestamp("us", "UTC"))
    utc_trips = trips.set_column(0, trips.schema[0].name, utc_timestamps)
    pq.write_table(
        utc_trips, tmp_path / "old.parquet", use_deprecated_int96_timestamps=int96
    )
    assert_same_rows(
        read_tree_with_schema_drift(spark, str(tmp_path), TAXI_TRIP_SCHEMA), trips
    )


def test_drifted_files_are_normalized_to_declared_schema(spark, tmp_path):
    trips = samples.arrow(samples.EDGE_CASE_TRIPS, TAXI_TRIP_SCHEMA)
    legacy_types = {"passenger_count": pa.float64(), "pulocationid": pa.int64()}
    retyped = trips.cast(
        pa.schema([(f.name, legacy_types.get(f.name, f.type)) for f in trips.schema])
    )
    renamed = pa.table(
        {name.upper(): retyped[name] for name in reversed(TAXI_TRIP_SCHEMA.names)}
    )
    with_extra_column = renamed.append_column("NOTE", pa.array(["x"] * len(trips)))
    (tmp_path / "old [1] 100%" / "a=b").mkdir(parents=True)
    pq.write_table(trips, tmp_path / "new.parquet")
    pq.write_table(retyped, tmp_path / "old [1] 100%" / "retyped.parquet")
    pq.write_table(
        with_extra_column, tmp_path / "old [1] 100%" / "a=b" / "oldest.parquet"
    )

    result_df = read_tree_with_schema_drift(spark, str(tmp_path), TAXI_TRIP_SCHEMA)

    assert_same_rows(result_df, pa.concat_tables([trips] * 3))


def test_drifted_files_are_read_from_hadoop_only_filesystem(spark, tmp_path):
    trips = samples.arrow(samples.EDGE_CASE_TRIPS, TAXI_TRIP_SCHEMA)
    passenger_counts = trips["passenger_count"].cast(pa.float64())
    retyped = trips.drop_columns("passenger_count").append_column(
        "PASSENGER_COUNT", passenger_counts
    )
    pq.write_table(trips, tmp_path / "new.parquet")
    pq.write_table(retyped, tmp_path / "old.parquet")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lake.link./raw", tmp_path.as_uri()
    )

    result_df = read_tree_with_schema_drift(
        spark, "viewfs://lake/raw", TAXI_TRIP_SCHEMA
    )

    assert_same_rows(result_df, pa.concat_tables([trips] * 2))


def test_missing_column_error_reports_file_and_column(spark, tmp_path):
    trips = samples.arrow([samples.make_trip()], TAXI_TRIP_SCHEMA)
    pq.write_table(trips, tmp_path / "whole.parquet")
    pq.write_table(trips.drop_columns("tip_amount"), tmp_path / "short.parquet")
    with pytest.raises(MissingColumnError, match="short.parquet lacks tip_amount"):
        read_tree_with_schema_drift(spark, str(tmp_path), TAXI_TRIP_SCHEMA)


def test_replace_overwrites_or_clears_only_outdated_partitions(spark, tmp_path):
    schema = StructType.fromDDL("x int, part string")
    table = PartitionedTable(spark, str(tmp_path / "table"), schema, ["part"])
    assert table.read().count() == 0
    table.replace(
        create_local_dataframe(spark, [(1, "a"), (2, "b"), (3, "007")], schema)
    )
    table.replace(
        create_local_dataframe(spark, [(4, "a")], schema), outdated=["part=a", "part=b"]
    )
    assert to_sorted_rows(table.read()) == [(3, "007"), (4, "a")]


def test_rewrite_repartitions_rows_before_staging(spark, tmp_path):
    schema = StructType.fromDDL("x long, part long")
    table = PartitionedTable(spark, str(tmp_path), schema, ["part"])
    single_partition_df = spark.range(400, numPartitions=1).selectExpr(
        "id AS x", "id % 4 AS part"
    )
    table.rewrite(
        single_partition_df,
        table.partitions_of(single_partition_df),
        arrange_first=True,
    )
    staged_row_counts = [
        pq.read_metadata(path).num_rows
        for path in tmp_path.glob("_pending/rows/part-*")
    ]
    assert sum(staged_row_counts) == 400 and max(staged_row_counts) < 200
    assert to_sorted_rows(table.read()) == to_sorted_rows(single_partition_df)


def test_write_avoids_small_files_with_aqe_disabled(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), StructType.fromDDL("x long, p long"), ["p"]
    )
    df = spark.range(4000, numPartitions=4).selectExpr("id AS x", "id % 100 AS p")
    large_batch_df = spark.range(40_000_000)
    with scoped_setting(spark, "spark.sql.adaptive.enabled", "false"):
        table.sized_for(large_batch_df, table.partitions_of(df)).append(df)
    assert len(list(tmp_path.glob("p=*/part-*"))) < 110
    assert table.read().count() == 4000


def test_append_ignores_orphan_files_from_interrupted_write(spark, tmp_path):
    schema = StructType.fromDDL("x int, part string")
    orphan_path = (
        tmp_path
        / "_temporary/0/task_202410010000_0001_m_000000/part=a/part-00000.parquet"
    )
    samples.write_file(orphan_path, [{"x": 1}], StructType.fromDDL("x int"))
    table = PartitionedTable(spark, str(tmp_path), schema, ["part"])
    table.append(create_local_dataframe(spark, [(1, "a")], schema))
    assert to_sorted_rows(table.read()) == [(1, "a")]


def test_register_rejects_catalog_name_used_by_another_table(spark, tmp_path):
    schema = StructType.fromDDL("x int, part string")
    first_table = PartitionedTable(spark, str(tmp_path / "it's a"), schema, ["part"])
    second_table = PartitionedTable(spark, str(tmp_path / "b"), schema, ["part"])
    first_table.register("contested")
    first_table.register("contested")
    with pytest.raises(ValueError, match="taken"):
        second_table.register("contested")


def test_register_supports_relative_table_path(spark, tmp_path):
    schema = StructType.fromDDL("x int, part string")
    table = PartitionedTable(
        spark, os.path.relpath(tmp_path / "table"), schema, ["part"]
    )
    table.append(create_local_dataframe(spark, [(1, "a")], schema))
    table.register("relative")
    assert to_sorted_rows(spark.table("relative")) == [(1, "a")]


def test_temporary_table_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with temporary_table(spark.range(3), "numbers") as materialized_df:
        paths = materialized_df.inputFiles()
        assert materialized_df.count() == 3
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in paths)
    with pytest.raises(FileNotFoundError):
        pq.read_table(paths[0])


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    fake_sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=fake_sc), "anything")


def test_folder_topic_streams_slices_in_ascending_order(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path / "topic"), files_per_batch=1)
    with scoped_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        topic.publish(make_outgoing_messages(spark, [7, 0, 3, 0, 9, 1, 0, 5]))
    topic.publish(make_outgoing_messages(spark, [11, 10]))
    batches = []

    Sink(str(tmp_path / "reader")).for_each_batch(
        topic.stream(), lambda batch_df, _: batches.append(batch_df.collect())
    ).awaitTermination()

    received = [message for batch in batches for message in batch]
    offsets = [message.msg_offset for message in received]
    assert len(batches) > 2
    assert [int(m.msg_value.split(b"/")[0]) for m in received] == [
        0,
        0,
        0,
        1,
        3,
        5,
        7,
        9,
        10,
        11,
    ]
    assert offsets == sorted(set(offsets))


def test_small_topic_streams_without_shuffle(spark, odd_dir, capsys):
    Dataset(spark, odd_dir).ride_messages().stream().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_backlog_meter_reads_each_log_file_once(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    samples.write_file(
        tmp_path / "first [1].parquet", samples.EDGE_CASE_MESSAGES[:3], MESSAGE_SCHEMA
    )
    assert topic.backlog_meter()(None, 1) == 2
    # Deliberately corrupt the file so that reading it again would fail.
    (tmp_path / "first [1].parquet").write_bytes(b"spoilt")
    samples.write_file(
        tmp_path / "second.parquet", samples.EDGE_CASE_MESSAGES[3:5], MESSAGE_SCHEMA
    )
    assert topic.backlog_meter()(None, 1) == 4


def test_partition_is_due_for_compaction_when_idle_or_at_max_appends():
    append_tracker = AppendTally(max_appends=3)
    batches = [{"a", "b", "c"}, {"a", "b"}, {"a"}, {"a"}, set()]
    assert [append_tracker.due_after(batch) for batch in batches] == [
        set(),
        set(),
        {"a", "b"},
        set(),
        set(),
    ]


def make_fake_kafka_topic(spark, topic_dir):
    """Return a KafkaTopic backed by a Parquet directory, since tests run without a broker."""
    return KafkaTopic(
        spark, "nowhere:1", "rides", {"path": str(topic_dir)}, connector="parquet"
    )


def test_kafka_topic_publishes_keys_and_values_in_slice_order(spark, tmp_path):
    make_fake_kafka_topic(spark, tmp_path).publish(
        make_outgoing_messages(spark, [2, 0, 1])
    )
    output_files = sorted(
        tmp_path.glob("part-*"), key=lambda path: path.stat().st_mtime_ns
    )
    records = [
        record for path in output_files for record in pq.read_table(path).to_pylist()
    ]
    assert records == [
        {"key": b"k", "value": value} for value in (b"0/1", b"1/2", b"2/0")
    ]


def test_kafka_records_are_mapped_to_message_schema(spark, tmp_path):
    broker_time = samples.parse_timestamp("08:00")
    record = {
        "key": b"1",
        "value": b"{}",
        "partition": 2,
        "offset": 4,
        "timestamp": broker_time,
    }
    (tmp_path / "broker").mkdir()
    pq.write_table(pa.Table.from_pylist([record]), tmp_path / "broker" / "log.parquet")
    with scoped_setting(spark, "spark.sql.streaming.schemaInference", "true"):
        stream_df = make_fake_kafka_topic(spark, tmp_path / "broker").stream()
    assert stream_df.columns == MESSAGE_SCHEMA.names
    result_df = Sink(str(tmp_path / "out")).append(stream_df).result()
    assert to_sorted_rows(result_df) == [(4, b"1", b"{}", broker_time, 2)]


def test_kafka_backlog_sums_lag_across_partitions(spark, tmp_path):
    unused_fields = [
        "description",
        "startOffset",
        "inputRowsPerSecond",
        "processedRowsPerSecond",
    ]
    progress = SourceProgress.fromJson(
        dict.fromkeys(unused_fields)
        | {
            "numInputRows": 1,
            "endOffset": {"rides": {"0": 5, "1": 7}},
            "latestOffset": {"rides": {"0": 8, "1": 9}},
        }
    )
    assert make_fake_kafka_topic(spark, tmp_path).backlog_meter()(progress, 12) == 5
