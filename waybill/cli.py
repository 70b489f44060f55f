"""Run the pipeline's jobs and reports.

Broker and database settings come from the WAYBILL_KAFKA_* and WAYBILL_DB_* variables.
"""

import inspect
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from waybill.catalog import discover_queries
from waybill.jobs.backfill import backfill
from waybill.jobs.batch_loads import load_new_batches
from waybill.jobs.compact import compact
from waybill.jobs.end_to_end import drain_and_load, drain_and_load_new
from waybill.jobs.ingest import start_ingest
from waybill.jobs.load import RejectedLinesError, load_folder
from waybill.jobs.publish import publish_probes
from waybill.model import EVENT_COLUMNS
from waybill.plans.volume import get_top_events_by_offset
from waybill.session import build_session
from waybill.settings import SettingsError, require_settings
from waybill.sources.checkpoints import read_checkpoint
from waybill.sources.database import DatabaseSettings, DatabaseTable
from waybill.sources.kafka import BrokerSettings, KafkaTopic
from waybill.sources.landing import LandingFolder, with_line_numbers
from waybill.sources.record_tables import event_table
from waybill.sources.table import VersionedTable
from waybill.sources.topics import LATEST, FolderTopic, Topic
from waybill.streaming import deliveries, events, monitors, shipment_state, silence
from waybill.streaming.runner import CONTINUOUS, MODES
from waybill.workspace import materialize

STREAM_JOBS = {
    "upsert": events.upsert_events,
    "dedup": events.pass_messages_once,
    "route": events.route_records,
    "hourly-counts": monitors.count_statuses_hourly,
    "failure-rate": monitors.watch_parse_failures,
    "shipment-state": shipment_state.track_shipments,
    "deliveries": deliveries.match_deliveries,
    "silence": silence.alert_on_silence,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    try:
        options.handler(options)
    except (SettingsError, RejectedLinesError, FileNotFoundError) as error:
        print(f"waybill: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(prog="waybill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command(
        "ingest",
        _ingest,
        _add_topic_options,
        _add_landing_options,
        _add_reader_options,
        _add_mode_options,
    )
    subparser = add_command(
        "run",
        _run,
        _add_topic_options,
        _add_landing_options,
        _add_reader_options,
        _add_load_options,
    )
    subparser.add_argument(
        "--incremental", action="store_true", help="load only new committed batches"
    )

    load_mode_group = add_command(
        "load", _load, _add_landing_options, _add_load_options
    ).add_mutually_exclusive_group()
    load_mode_group.add_argument(
        "--strict", action="store_true", help="write nothing if a line is rejected"
    )
    load_mode_group.add_argument(
        "--incremental", action="store_true", help="load only new committed batches"
    )

    subparser = add_command(
        "stream", _stream, _add_topic_options, _add_reader_options, _add_mode_options
    )
    subparser.add_argument("job", choices=STREAM_JOBS)
    subparser.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    subparser.add_argument(
        "--history", help="event table that shipment-state starts from"
    )
    subparser.add_argument(
        "--state-partitions", type=int, help="number of stores of a stateful job"
    )

    subparser = add_command("publish", _publish, _add_topic_options)
    subparser.add_argument(
        "--input", required=True, help="Parquet table of outbound events"
    )
    subparser = add_command("compact", _compact, _add_landing_options)
    subparser.add_argument("--archive", required=True, help="archive folder")
    add_command("backfill", _backfill).add_argument(
        "--table", required=True, help="event table folder"
    )
    add_command("latest", _latest, _add_target_options)

    subparser = add_command(
        "export", _export, _add_topic_options, _add_landing_options, _add_target_options
    )
    subparser.add_argument(
        "--checkpoint", required=True, help="checkpoint folder of the ingest job"
    )
    subparser.add_argument("--output", required=True, help="new dataset folder")

    add_command("list", _list)
    subparser = add_command("query", _query)
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument("data_dir", help="dataset folder")
    subparser.add_argument(
        "--output", help="new Parquet folder; without it the first rows are shown"
    )
    return parser


def _add_topic_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic-folder", help="use a folder of Parquet records, not the broker"
    )
    parser.add_argument(
        "--topics", help="comma-separated list, in place of WAYBILL_KAFKA_TOPIC"
    )


def _add_landing_options(parser: ArgumentParser) -> None:
    parser.add_argument("--landing", required=True, help="landing folder")
    parser.add_argument(
        "--skip-lost",
        action="store_true",
        help="go on although unread committed files are gone",
    )


def _add_reader_options(parser: ArgumentParser) -> None:
    parser.add_argument("--checkpoint", required=True, help="checkpoint folder")
    parser.add_argument(
        "--start",
        default=LATEST,
        help='where a new checkpoint begins: earliest, latest or like {"scans":{"0":23,"1":-2}}',
    )


def _add_mode_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--mode", choices=MODES, default=CONTINUOUS, help="once stops when drained"
    )


def _add_target_options(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--table", help="event table folder")
    target_group.add_argument(
        "--database", action="store_true", help="use the table in the database"
    )


def _add_load_options(parser: ArgumentParser) -> None:
    _add_target_options(parser)
    parser.add_argument(
        "--quarantine", help="folder for rejected lines; needed unless strict"
    )


def _build_topic(options: Namespace) -> Topic:
    if options.topic_folder:
        return FolderTopic(build_session(), options.topic_folder, options.topics)
    env_overrides = (
        {} if options.topics is None else {"WAYBILL_KAFKA_TOPIC": options.topics}
    )
    settings = BrokerSettings.from_environment(os.environ | env_overrides)
    return KafkaTopic(build_session(), settings)


def _build_target_table(options: Namespace) -> VersionedTable | DatabaseTable:
    if options.table:
        return event_table(build_session(), options.table)
    settings = DatabaseSettings.from_environment()
    return DatabaseTable(build_session(), settings)


def _read_events(options: Namespace) -> DataFrame:
    return _build_target_table(options).read().select(*EVENT_COLUMNS)


def _build_landing_folder(options: Namespace) -> LandingFolder:
    return LandingFolder(build_session(), options.landing, options.skip_lost)


def _ingest(options: Namespace) -> None:
    """Land a topic's records as JSON lines."""
    start_ingest(
        _build_topic(options),
        options.landing,
        options.checkpoint,
        options.mode,
        options.start,
    ).awaitTermination()


def _load(options: Namespace) -> None:
    """Parse a landing folder and upsert it into the event table."""
    if options.incremental:
        require_settings(table=options.table)
        print(
            load_new_batches(
                _build_landing_folder(options),
                _build_target_table(options),
                options.quarantine,
            )
        )
    else:
        target = _build_target_table(options)
        print(
            load_folder(
                _build_landing_folder(options),
                target,
                options.quarantine,
                options.strict,
            )
        )


def _run(options: Namespace) -> None:
    """Drain the topic, then load the landing folder."""
    if options.incremental:
        require_settings(table=options.table)
    job = drain_and_load_new if options.incremental else drain_and_load
    topic = _build_topic(options)
    target = _build_target_table(options)
    landing = _build_landing_folder(options)
    print(
        job(
            topic,
            landing,
            options.checkpoint,
            target,
            options.quarantine,
            options.start,
        )
    )


def _stream(options: Namespace) -> None:
    """Run a streaming job that updates a table from the topic."""
    job = STREAM_JOBS[options.job]
    optional_args = {
        "history": options.history,
        "state_partitions": options.state_partitions,
    }
    job_kwargs = {name: value for name, value in optional_args.items() if value}
    if unsupported_args := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SettingsError(
            f"--{min(unsupported_args).replace('_', '-')} does not apply to {options.job}"
        )
    if options.history:
        job_kwargs["history"] = event_table(build_session(), options.history).read()
    records_df = _build_topic(options).subscribe(options.start, options.checkpoint)
    job(
        records_df, options.output, options.checkpoint, options.mode, **job_kwargs
    ).awaitTermination()


def _publish(options: Namespace) -> None:
    """Publish table rows as keyed JSON probe messages."""
    topic = _build_topic(options)
    publish_probes(build_session().read.parquet(options.input), topic)


def _compact(options: Namespace) -> None:
    """Add the committed landing files to a Parquet archive."""
    compact(_build_landing_folder(options), options.archive)


def _backfill(options: Namespace) -> None:
    """Reparse the stored messages and repair the events that differ."""
    print(
        f"Repaired {backfill(event_table(build_session(), options.table)).count()} events"
    )


def _latest(options: Namespace) -> None:
    """Show the twenty events with the highest offsets."""
    get_top_events_by_offset(_read_events(options)).show()


def _export(options: Namespace) -> None:
    """Export every pipeline stage to a dataset that the queries can read."""
    landing = _build_landing_folder(options)
    lines_df = materialize(landing.lines())
    stages = {
        "broker_records": _build_topic(options).read(),
        "checkpoint_offsets": read_checkpoint(build_session(), options.checkpoint),
        "landing_commits": landing.commits(),
        "landing_lines": with_line_numbers(lines_df, lines_df),
        "shipment_events": _read_events(options),
    }
    for name, df in stages.items():
        df.write.parquet(f"{options.output}/{name}.parquet")


def _list(options: Namespace) -> None:
    """List the available queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(options: Namespace) -> None:
    """Run a query on a dataset."""
    result_df = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
