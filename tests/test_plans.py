from dataclasses import replace
from datetime import date

import pyarrow.csv
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from curbline import cli
from curbline.plans import archive, batch_run, monthly_loads
from curbline.plans.batch_run import STAGES, BatchRun
from curbline.reports.sql import TRIP_ANALYTICS_REPORT
from curbline.schemas import PICKUP_TIME, TAXI_TRIP_SCHEMA
from curbline.session import scoped_setting
from curbline.trips.cleaning import CleaningRules
from curbline.trips.sql import FEATURES, LABELLED
from tests import samples
from tests.comparing import assert_same_rows, to_sorted_rows, run_sql
from tests.samples import frame, make_trip


@pytest.fixture
def run(spark, tmp_path):
    samples.write_file(
        tmp_path / "raw/first.parquet", samples.EDGE_CASE_TRIPS[:20], TAXI_TRIP_SCHEMA
    )
    samples.write_file(
        tmp_path / "raw/2024/late/rest.parquet",
        samples.EDGE_CASE_TRIPS[20:],
        TAXI_TRIP_SCHEMA,
    )
    pyarrow.csv.write_csv(samples.ZONES, tmp_path / "zones.csv")
    return BatchRun(
        spark, *(str(tmp_path / name) for name in ("raw", "zones.csv", "out"))
    )


def test_partial_run_resumes_with_remaining_stages(run, odd_dir):
    assert run.run(last_stage="features") == ["enriched", "features"]
    assert replace(run).run() == ["reports", "model"]
    assert replace(run).run() == []

    labelled = run_sql(odd_dir, f"WITH {LABELLED} FROM labelled")
    enriched = labelled.drop_columns(["pulocationid", "dolocationid"])
    features = run_sql(odd_dir, f"WITH {FEATURES} FROM features")
    assert_same_rows(run.stored("enriched"), enriched)
    assert_same_rows(run.stored("features"), features.drop_columns(PICKUP_TIME))
    assert dict(to_sorted_rows(run.row_counts())) == {
        "raw": len(samples.EDGE_CASE_TRIPS),
        "enriched": enriched.num_rows,
        "features": features.num_rows,
        "reports": run_sql(odd_dir, TRIP_ANALYTICS_REPORT).num_rows,
        "model": len(features["tip_amount"].drop_null()),
    }


def test_rerun_overwrites_partially_written_table(run, monkeypatch):
    def fail_after_partial_write(df, path):
        df.limit(1).write.mode("overwrite").parquet(path)
        raise OSError("disk full")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(batch_run, "write_table", fail_after_partial_write)
        run.run()
    assert run.run(last_stage="enriched") == ["enriched"]
    assert run.stored("enriched").count() > 1


def test_new_files_or_rules_invalidate_completed_stage(run, tmp_path):
    run = replace(run, rules=CleaningRules(date(2024, 6, 1), date(2024, 6, 30)))
    run.run(STAGES[0])
    assert run.stored("enriched").count() == 1

    samples.write_file(
        tmp_path / "raw/more.parquet", [make_trip("2024-06-20 10:00")], TAXI_TRIP_SCHEMA
    )
    run.run(STAGES[0])
    assert run.stored("enriched").count() == 2

    replace(run, rules=CleaningRules(date(2024, 6, 16), date(2024, 6, 30))).run(
        STAGES[0]
    )
    assert run.stored("enriched").count() == 1


def test_archive_is_globally_sorted_and_splits_skewed_timestamp_across_files(
    spark, tmp_path
):
    trips = [make_trip(f"2024-05-{day:02} 10:00") for day in range(28, 0, -1)] + [
        make_trip()
    ] * 60
    with scoped_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        archive.write_archive(frame(spark, trips, TAXI_TRIP_SCHEMA), str(tmp_path))
    files = [pq.read_table(path) for path in sorted(tmp_path.glob("part-*"))]
    pickup_times = [time for file in files for time in file[PICKUP_TIME].to_pylist()]
    ranks = [rank for file in files for rank in file["pickup_rank"].to_pylist()]
    assert pickup_times == sorted(trip[PICKUP_TIME] for trip in trips)
    assert ranks == [pickup_times.index(time) + 1 for time in pickup_times]
    assert max(file.num_rows for file in files) < 40


def test_reload_overwrites_only_its_source_month(spark, zones, tmp_path):
    table = monthly_loads.MonthlyTable(spark, str(tmp_path / "table"))

    def load_month(month, *pickup_times):
        trips_df = frame(
            spark,
            [make_trip(time, source_month=month) for time in pickup_times],
            TAXI_TRIP_SCHEMA,
        )
        monthly_loads.load_deliveries(table, trips_df, zones, [month])
        return to_sorted_rows(table.read(), "pickup_month", "source_month")

    load_month("2024-01", "2024-01-05 10:00")
    january_files = set(tmp_path.rglob("part-*"))
    rows_with_late_trip = load_month("2024-02", "2024-02-05 10:00", "2024-01-31 10:00")
    assert rows_with_late_trip == [
        ("2024-01", "2024-01"),
        ("2024-01", "2024-02"),
        ("2024-02", "2024-02"),
    ]
    assert (
        load_month("2024-02", "2024-02-05 10:00", "2024-01-31 10:00")
        == rows_with_late_trip
    )
    assert load_month("2024-02", "2024-02-05 10:00") == [
        ("2024-01", "2024-01"),
        ("2024-02", "2024-02"),
    ]
    assert january_files <= set(tmp_path.rglob("part-*"))


def write_raw_trip_file(path, **extra_columns):
    """Write a single-trip Parquet file with ``extra_columns`` and no ``source_month`` column."""
    trips = samples.arrow([make_trip()], TAXI_TRIP_SCHEMA).drop_columns("source_month")
    for name, value in extra_columns.items():
        trips = trips.append_column(name, [[value]])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(trips, path)


@pytest.fixture
def deliveries(tmp_path):
    root = tmp_path / "copy of 2020-01" / "files"
    write_raw_trip_file(root / "yellow_2024-05.parquet", Airport_Fee=1)
    write_raw_trip_file(
        root / "deep/2024-06/er/part-0-1234-56ab.parquet", airport_fee=1.5, NOTE="x"
    )
    write_raw_trip_file(root / "other.parquet")
    return root


RAW_FILE_ROWS = [("2024-05", 1.0, None), ("2024-06", 1.5, "x"), ("undated", None, None)]


def test_load_reads_only_requested_months_and_evolves_schema(
    spark, zones, deliveries, tmp_path
):
    table = monthly_loads.MonthlyTable(spark, str(tmp_path / "table"))
    monthly_loads.load_month_files(table, str(deliveries), zones, ["2024-05"])
    assert "note" not in table.read().columns
    # Corrupt the file so that any attempt to read it again fails.
    (deliveries / "yellow_2024-05.parquet").write_bytes(b"spoilt")
    monthly_loads.load_month_files(
        table, str(deliveries), zones, ["2024-06", "undated", "2024-06"]
    )
    assert (
        to_sorted_rows(table.read(), "source_month", "airport_fee", "note")
        == RAW_FILE_ROWS
    )

    write_raw_trip_file(deliveries / "2024-07.parquet", note=7)
    with pytest.raises(ValueError, match="holds note as"):
        monthly_loads.load_month_files(table, str(deliveries), zones, ["2024-07"])


def test_batch_merges_raw_file_schemas_and_infers_source_month(run, deliveries):
    enriched_df = replace(run, trips_root=str(deliveries)).write_enriched()
    assert (
        to_sorted_rows(enriched_df, "source_month", "airport_fee", "note")
        == RAW_FILE_ROWS
    )


def test_archive_scans_trips_twice(spark, tmp_path):
    rows_scanned = spark.sparkContext.accumulator(0)
    count_row_udf = udf(
        lambda: rows_scanned.add(1) or True, "boolean"
    ).asNondeterministic()
    archive.write_archive(
        frame(spark, [make_trip()] * 5, TAXI_TRIP_SCHEMA).filter(count_row_udf()),
        str(tmp_path),
    )
    assert rows_scanned.value == 2 * 5


def test_cli_runs_batch_jobs(spark, run, odd_dir, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    date_args = "--first-day 2024-8-1 --last-day 2024-8-31"
    input_args = f"--trips {run.trips_root} --zones {run.zones_csv} {date_args}"

    cli.main(f"batch {input_args} --output {run.output} --last-stage enriched".split())
    cli.main(
        f"load-months {input_args} --output {tmp_path}/monthly --month 2024-08".split()
    )
    cli.main(f"query popular_pickup --data {odd_dir}".split())

    assert run.stored("enriched").count() == 1
    assert spark.read.parquet(f"{tmp_path}/monthly").count() == 1
    assert "Harbour,North" in capsys.readouterr().out
