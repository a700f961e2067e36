"""Run the library's jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from curbline.functions.clock import parse_day
from curbline.models import queries as model_queries
from curbline.plans import monthly_loads
from curbline.plans import queries as plan_queries
from curbline.plans.batch_run import STAGES, BatchRun
from curbline.quality import queries as quality_queries
from curbline.reports import queries as report_queries
from curbline.rides import backfill, replay
from curbline.rides import queries as ride_queries
from curbline.rides.events import decode_messages
from curbline.schemas import RIDE_TRIP_SCHEMA, TAXI_TRIP_SCHEMA
from curbline.session import build_session, local_settings
from curbline.sources.tables import read_tree, stream_tree, write_table
from curbline.sources.topics import FolderTopic, KafkaTopic, Topic
from curbline.sources.trip_files import read_trip_files
from curbline.sources.zones import read_zone_csv
from curbline.streaming import event_table, landing, totals, trip_files, windows
from curbline.streaming import queries as stream_queries
from curbline.streaming.consumer import Consumer
from curbline.streaming.event_table import EventTable, Layout
from curbline.streaming.monitoring import HealthLog, observe_arrivals, supervise
from curbline.streaming.sinks import (
    STATE_STORES,
    AVAILABLE_NOW,
    Sink,
    processing_time_trigger,
)
from curbline.trips.cleaning import DEFAULT_RULES, CleaningRules

_QUERY_MODULES = (
    plan_queries,
    report_queries,
    quality_queries,
    model_queries,
    ride_queries,
    stream_queries,
)

_OPTIONS = {
    "trips": dict(required=True, help="folder tree of taxi trip files"),
    "rides": dict(required=True, help="Parquet file or folder of ride-hail trips"),
    "zones": dict(required=True, help="CSV file of the zone lookup"),
    "model": dict(
        required=True, help="a saved tip model, such as a batch's model/coefficients"
    ),
    "output": dict(required=True, help="folder for the results"),
    "first-day": dict(
        type=parse_day, default=DEFAULT_RULES.first_day, help="of the clean trips"
    ),
    "last-day": dict(
        type=parse_day, default=DEFAULT_RULES.last_day, help="of the clean trips"
    ),
    "topic": dict(required=True, help="a folder, or with --kafka the name of a topic"),
    "kafka": dict(metavar="SERVERS", help="Kafka bootstrap servers"),
    "kafka-option": dict(
        nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    ),
    "table-name": dict(
        default=Consumer.table_name, help="of the event table in the catalog"
    ),
    "table-period": dict(
        type=int, default=Layout.period_seconds, help="seconds per partition"
    ),
    "by-key": dict(
        action=argparse.BooleanOptionalAction, default=True, help="a partition per key"
    ),
    "interval": dict(default=Consumer.refresh_interval, help="between batches"),
    "files-per-batch": dict(
        type=int, help="work off a folder's backlog in steps of this size"
    ),
    "until-caught-up": dict(action="store_true", help="stop when no input is waiting"),
    "state-partitions": dict(
        type=int, help="fixed at the first start; by default one per core"
    ),
    "state-store": dict(
        choices=STATE_STORES, help="fixed at the first start; by default by job"
    ),
    "echo": dict(action="store_true", help="also print totals and winners"),
}
_DAYS = ("first-day", "last-day")
_TOPIC = ("topic", "kafka", "kafka-option")
_TABLE = ("table-name", "table-period", "by-key")
_STATE = ("state-partitions", "state-store")
_STREAM = ("output", "interval", "files-per-batch", "until-caught-up", "echo", *_STATE)

# Jobs available to `follow`: name -> (start function, inputs passed before the sink).
STREAMS = {
    "decoded": (landing.land_events, ["events"]),
    "quarantine": (landing.land_with_quarantine, ["events"]),
    "distinct": (landing.land_distinct_events, ["events"]),
    "changes": (event_table.keep_change_feed, ["events", "event_table"]),
    "counter": (totals.keep_ongoing_trips, ["events"]),
    "zone-balances": (totals.keep_zone_balances, ["events", "zones"]),
    "resends": (totals.keep_distinct_estimates, ["events"]),
    "surges": (totals.keep_surges, ["events", "rides"]),
    "zone-counts": (windows.keep_zone_counts, ["events", "zones"]),
    "city-counts": (windows.keep_city_counts, ["events"]),
    "window-winners": (windows.keep_window_winners, ["events", "zones"]),
    "announcements": (windows.keep_announcements, ["events", "zones"]),
}
_INPUT_OPTIONS = {
    "events": _TOPIC,
    "event_table": _TABLE,
    "zones": ["zones"],
    "rides": ["rides"],
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, start a Spark session and run the selected job."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("curbline").setLevel(logging.INFO)
    settings = local_settings(options.local_cores) if options.local_cores else {}
    options.job(_Call(build_session(f"curbline {options.command}", settings), options))


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of all ``queries`` modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass(frozen=True)
class _Call:
    """Spark session and parsed options, with helpers to build the configured sources and sinks."""

    spark: SparkSession
    options: argparse.Namespace

    def topic(self) -> Topic:
        options = self.options
        if options.kafka:
            return KafkaTopic(
                self.spark, options.kafka, options.topic, dict(options.kafka_option)
            )
        return FolderTopic(self.spark, options.topic, options.files_per_batch)

    def events(self) -> DataFrame:
        return decode_messages(observe_arrivals(self.topic().stream()))

    def arriving_trips(self) -> DataFrame:
        return stream_tree(
            self.spark,
            self.options.trips,
            TAXI_TRIP_SCHEMA,
            self.options.files_per_batch,
        )

    def rides(self) -> DataFrame:
        return read_tree(self.spark, self.options.rides, RIDE_TRIP_SCHEMA)

    def zones(self) -> DataFrame:
        return read_zone_csv(self.spark, self.options.zones)

    def rules(self) -> CleaningRules:
        return CleaningRules(self.options.first_day, self.options.last_day)

    def layout(self) -> Layout:
        return Layout(self.options.table_period, self.options.by_key)

    def event_table(self) -> EventTable:
        path = f"{self.options.output}/events"
        return EventTable(self.spark, path, self.options.table_name, self.layout())

    def sink(self) -> Sink:
        options = self.options
        trigger = (
            AVAILABLE_NOW
            if options.until_caught_up
            else processing_time_trigger(options.interval)
        )
        state_options = options.state_partitions, options.state_store
        return Sink(options.output, trigger, options.echo, *state_options)


def _batch(ctx: _Call) -> None:
    """Clean the trips, write the reports and train the tip model, skipping completed stages."""
    options = ctx.options
    batch_run = BatchRun(
        ctx.spark, options.trips, options.zones, options.output, ctx.rules()
    )
    batch_run.run(options.last_stage)


def _load_months(ctx: _Call) -> None:
    """Load monthly trip files of any layout into the enriched table, partitioned by month."""
    options = ctx.options
    table = monthly_loads.MonthlyTable(ctx.spark, options.output)
    if options.month_from == "path":
        root, months = options.trips, options.month
        monthly_loads.load_month_files(table, root, ctx.zones(), months, ctx.rules())
    else:
        trips = read_trip_files(ctx.spark, options.trips)
        months = options.month or monthly_loads.list_source_months(trips)
        monthly_loads.load_deliveries(table, trips, ctx.zones(), months, ctx.rules())


def _backfill(ctx: _Call) -> None:
    """Backfill pickup and dropoff events for all or selected days, partitioned by day."""
    history = backfill.event_history(ctx.spark, ctx.options.output)
    backfill.backfill_events(ctx.rides(), history, ctx.options.day or ())


def _replay(ctx: _Call) -> None:
    """Publish one day of rides as pickup and dropoff messages."""
    replay.replay_day(ctx.rides(), ctx.topic(), ctx.options.day)


def _consume(ctx: _Call) -> None:
    """Maintain the event table, the ongoing trip count and the busiest-zone leaderboard."""
    options = ctx.options
    consumer = Consumer(
        ctx.topic(),
        ctx.zones(),
        options.output,
        table_name=options.table_name,
        refresh_interval=options.interval,
        table_layout=ctx.layout(),
        echo=options.echo,
        state_partitions=options.state_partitions,
        state_store=options.state_store,
    )
    consumer.run(options.until_caught_up)


def _follow(ctx: _Call) -> None:
    """Run a single job on the event stream and record health metrics for each micro-batch."""
    health_log = HealthLog(ctx.spark, f"{ctx.options.output}/health", ctx.topic())
    start_stream, input_names = STREAMS[ctx.options.stream]
    started = start_stream(*[getattr(ctx, name)() for name in input_names], ctx.sink())
    queries = started if isinstance(started, dict) else {ctx.options.stream: started}
    supervise(queries.values(), lambda: health_log.record(queries))


def _profile_tips(ctx: _Call) -> None:
    """Update monthly tip profiles as trip files arrive."""
    trips, zones = ctx.arriving_trips(), ctx.zones()
    supervise([trip_files.maintain_tip_profiles(trips, zones, ctx.sink(), ctx.rules())])


def _score_tips(ctx: _Call) -> None:
    """Predict tips for incoming trips with a saved model."""
    rules = ctx.rules()
    query = trip_files.maintain_tip_predictions(
        ctx.arriving_trips(),
        ctx.zones(),
        ctx.options.model,
        rules.first_day,
        ctx.sink(),
        rules,
    )
    supervise([query])


def _query(ctx: _Call) -> None:
    """Run a named query on a data directory and show or write the result."""
    options = ctx.options
    result = named_queries()[options.name](ctx.spark, options.data)
    if options.output:
        write_table(result, options.output)
    else:
        result.show(options.rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbline", description=__doc__)
    parser.add_argument(
        "--local-cores", type=int, metavar="N", help="run on this machine"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable[[_Call], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, options)
        return subparser

    batch_cmd = add_command("batch", _batch, "trips", "zones", "output", *_DAYS)
    batch_cmd.add_argument("--last-stage", choices=STAGES, default=STAGES[-1])
    load_cmd = add_command(
        "load-months", _load_months, "trips", "zones", "output", *_DAYS
    )
    load_cmd.add_argument(
        "--month", action="append", help="source month to load; by default all"
    )
    load_cmd.add_argument(
        "--month-from",
        choices=("column", "path"),
        default="column",
        help="with path, a load opens only the files whose path names its month",
    )
    backfill_cmd = add_command("backfill", _backfill, "rides", "output")
    backfill_cmd.add_argument(
        "--day", type=parse_day, action="append", help="by default all days"
    )
    replay_cmd = add_command("replay", _replay, "rides", *_TOPIC)
    replay_cmd.add_argument("--day", type=parse_day, default=replay.DEFAULT_SERVICE_DAY)
    replay_cmd.set_defaults(files_per_batch=None)

    add_command("consume", _consume, *_TOPIC, "zones", *_TABLE, *_STREAM)
    stream_subparsers = add_command("follow", _follow).add_subparsers(
        dest="stream", required=True, metavar="JOB"
    )
    for name, (start_stream, input_names) in STREAMS.items():
        stream_cmd = stream_subparsers.add_parser(
            name, help=start_stream.__doc__.splitlines()[0]
        )
        for input_name in input_names:
            _add_options(stream_cmd, _INPUT_OPTIONS[input_name])
        _add_options(stream_cmd, _STREAM)
    add_command("profile-tips", _profile_tips, "trips", "zones", *_DAYS, *_STREAM)
    add_command("score-tips", _score_tips, "trips", "zones", "model", *_DAYS, *_STREAM)

    query_cmd = add_command("query", _query)
    query_cmd.add_argument("name", choices=named_queries(), metavar="NAME")
    query_cmd.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    query_cmd.add_argument(
        "--output", help="write the result here instead of showing it"
    )
    query_cmd.add_argument("--rows", type=int, default=20, help="how many rows to show")
    query_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    query_cmd.epilog = "\n".join(
        f"{name}\n    {func.__doc__}" for name, func in named_queries().items()
    )
    return parser


def _add_options(parser: argparse.ArgumentParser, names: Iterable[str]) -> None:
    for name in names:
        parser.add_argument(f"--{name}", **_OPTIONS[name])
