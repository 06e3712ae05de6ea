"""Presence analytics on Spark: ingest sensor lines, update metrics and run reports."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from passerby.operators.privacy import opted_out_keys
from passerby.plans.catalog import PLANS
from passerby.session import build_session
from passerby.sinks.database import URL_VARIABLE, Database, DatabaseSettings
from passerby.sinks.figures import FIGURES, FigureTable
from passerby.sources.feed import (
    backlog_batch_bytes,
    stream_feed,
    stream_socket,
    stream_text_files,
)
from passerby.sources.tables import read_tables
from passerby.storage import temporary_tables
from passerby.streaming.app import AppSettings, build_job
from passerby.streaming.ingest import DeduplicateLinesJob, LandingJob, LineFileJob
from passerby.streaming.job import BATCH_INTERVAL, FeedJob, await_all
from passerby.streaming.monitoring import (
    ClosedHoursJob,
    FeedHealthJob,
    SensorSilenceJob,
)
from passerby.streaming.presence import (
    ApproximateDayVisitsJob,
    EntranceToCheckoutJob,
    LivePresenceJob,
    StaysJob,
)
from passerby.streaming.registry import HistoryJob, PairRegistry
from passerby.streaming.upkeep import maintain_history
from passerby.streaming.visitors import (
    CounterSessionsJob,
    RunningCountsJob,
    ShopVisitorEventsJob,
)

# Jobs for the `track` command: the job class, followed by the tables it reads in addition to the feed.
STREAMING_JOBS = {
    "history": (HistoryJob, "device_history"),
    "distinct-lines": (DeduplicateLinesJob,),
    "running-counts": (RunningCountsJob,),
    "shop-visitor-events": (ShopVisitorEventsJob, "device_history"),
    "counter-lives": (CounterSessionsJob,),
    "live-presence": (LivePresenceJob, "sensors"),
    "stays": (StaysJob,),
    "entrance-to-checkout": (EntranceToCheckoutJob, "sensors"),
    "approximate-day-visits": (ApproximateDayVisitsJob,),
    "feed-health": (FeedHealthJob,),
    "sensor-silence": (SensorSilenceJob,),
    "closed-hours": (ClosedHoursJob,),
}

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("passerby").setLevel(logging.INFO)
    parser = build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except ValueError as error:
        parser.error(str(error))


def duration(text: str) -> timedelta:
    """Parse a duration such as ``30s``, ``10m``, ``6h`` or ``180d``. The default unit is seconds."""
    amount, unit = (
        (text[:-1], text[-1]) if text[-1:] in _DURATION_UNITS else (text, "s")
    )
    value = timedelta(**{_DURATION_UNITS[unit]: float(amount)})
    if value <= timedelta(0):
        raise ValueError("a duration must be positive")
    return value


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="passerby", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    receive_parser = add_command("receive", _ingest_socket_feed)
    receive_parser.add_argument("--host", required=True)
    receive_parser.add_argument("--port", required=True, type=int)
    _add_stream_options(receive_parser)

    _add_stream_options(add_command("load-files", _load_files), "live", "once")

    metrics_parser = add_command("figures", _run_metrics_job)
    _add_stream_options(metrics_parser, "live", "once", "recorded")
    metrics_parser.add_argument(
        "--jobs", nargs="+", choices=FIGURES, default=list(FIGURES), help="default: all"
    )
    metrics_parser.add_argument(
        "--history", help="Parquet table of known pairs, loaded at every start"
    )
    metrics_parser.add_argument(
        "--tags", help="Parquet table of device tags; opted-out devices are ignored"
    )
    metrics_parser.add_argument(
        "--filter-history", action="store_true", help="consult a filter of the history"
    )
    metrics_parser.add_argument(
        "--stored", help="folder of stored_* figure tables to merge into"
    )
    metrics_parser.add_argument(
        "--database", action="store_true", help=f"use the database at ${URL_VARIABLE}"
    )

    show_parser = add_command("show", _show_metrics_table)
    show_parser.add_argument("figure", choices=FIGURES)
    show_parser.add_argument(
        "--output", required=True, help="the folder that the figures command writes to"
    )
    _add_result_option(show_parser)

    maintenance_parser = add_command("maintain-history", _maintain_history)
    maintenance_parser.add_argument(
        "--output", required=True, help="the folder of the stopped job"
    )
    maintenance_parser.add_argument(
        "--data", required=True, help="folder with sightings and device_tags"
    )
    maintenance_parser.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    maintenance_parser.add_argument(
        "--retention", type=duration, required=True, help="such as 180d"
    )

    track_parser = add_command("track", _run_streaming_job)
    track_parser.add_argument("job", choices=STREAMING_JOBS)
    track_parser.add_argument(
        "--data",
        help="folder of input tables, for jobs that read sensors or the history",
    )
    _add_stream_options(track_parser, "live", "once", "recorded")
    _add_result_option(track_parser)

    database_parser = add_command("create-database", _create_database)
    database_parser.add_argument(
        "--data",
        help="folder with device_history and the stored_* tables to start from",
    )

    plan_subparsers = add_command("run", _run_plan).add_subparsers(
        dest="plan", required=True, metavar="PLAN"
    )
    for name, plan in PLANS.items():
        summary = plan.__doc__.splitlines()[0]
        _add_plan_options(
            plan_subparsers.add_parser(name, help=summary, description=plan.__doc__),
            plan,
        )
    return parser


def _add_stream_options(parser: argparse.ArgumentParser, *modes: str) -> None:
    mode_help = {
        "live": "follow the source",
        "once": "work off what has arrived",
        "recorded": "play back a table whose files are in no particular order",
    }
    parser.set_defaults(mode="live")
    if modes:
        parser.add_argument("--source", required=True, help="folder to read")
        parser.add_argument(
            "--mode",
            choices=modes,
            help="; ".join(f"{m}: {mode_help[m]}" for m in modes),
        )
    parser.add_argument(
        "--output", required=True, help="folder for the job's tables and saved progress"
    )
    parser.add_argument(
        "--interval", type=duration, default=BATCH_INTERVAL, help="between batches; 30s"
    )


def _add_result_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--result",
        help="write all rows here as Parquet instead of showing the first ones",
    )


def _add_plan_options(
    parser: argparse.ArgumentParser, plan: Callable[..., DataFrame]
) -> None:
    parser.add_argument("--data", required=True, help="folder of input tables")
    _add_result_option(parser)
    converters = {timedelta: duration, date: date.fromisoformat, type(None): str}
    for name, default in _get_optional_parameters(plan).items():
        is_multi_value = isinstance(default, tuple)
        value_type = type(default[0] if is_multi_value else default)
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=converters.get(value_type, value_type),
            nargs="+" if is_multi_value else None,
            default=default,
            help="default: %(default)s",
        )


def _get_optional_parameters(plan: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a plan's optional parameters and their defaults."""
    parameters = inspect.signature(plan).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _ingest_socket_feed(options: argparse.Namespace) -> None:
    """Ingest lines from a socket into <output>/feed_lines.parquet, adding arrival times and sequence numbers."""
    spark = build_session("passerby-receive")
    _run_stream(
        LandingJob(spark, options.output),
        stream_socket(spark, options.host, options.port),
        options,
    )


def _load_files(options: argparse.Namespace) -> None:
    """Load text files of sensor lines into a typed table partitioned by date."""
    spark = build_session("passerby-load-files")
    _run_stream(
        LineFileJob(spark, options.output),
        stream_text_files(spark, options.source),
        options,
    )


def _run_metrics_job(options: argparse.Namespace) -> None:
    """Update the daily, hourly, dwell time and new/returning visitor metrics from an ingested feed."""
    settings = AppSettings(
        source=options.source,
        output_dir=options.output,
        jobs=options.jobs,
        interval=options.interval,
        history=options.history,
        stored_dir=options.stored,
        database=DatabaseSettings.from_environment() if options.database else None,
        filter_history=options.filter_history,
        tags=options.tags,
    )
    _run_on_feed(build_job(build_session("passerby-figures"), settings), options)


def _show_metrics_table(options: argparse.Namespace) -> None:
    """Show or export the current contents of a metrics table."""
    table = FigureTable(
        build_session("passerby-show"), options.output, FIGURES[options.figure]
    )
    if not table.folder.exists():
        raise ValueError(f"{options.output} holds no {options.figure} table")
    _write_or_show(table.read(), options)


def _maintain_history(options: argparse.Namespace) -> None:
    """Maintain a stopped job's copy of the history: expire and repair records, and erase opted-out devices."""
    spark = build_session("passerby-maintain-history")
    registry = PairRegistry(spark, options.output)
    if not registry.table.exists():
        raise ValueError(f"{options.output} holds no history")
    sightings_df, tags_df = read_tables(spark, options.data, "sightings", "device_tags")
    with temporary_tables(spark):
        maintain_history(
            registry,
            sightings_df,
            opted_out_keys(tags_df),
            options.as_of,
            options.retention,
        )


def _run_streaming_job(options: argparse.Namespace) -> None:
    """Run the selected streaming job on an ingested feed, and show its result if the run terminates."""
    job_class, *table_names = STREAMING_JOBS[options.job]
    if table_names and not options.data:
        raise ValueError(
            f"{options.job} needs --data, a folder that holds {', '.join(table_names)}"
        )
    spark = build_session(f"passerby-{options.job}")
    job = job_class(
        spark, options.output, *read_tables(spark, options.data, *table_names)
    )
    _run_on_feed(job, options)
    _write_or_show(job.result(), options)


def _create_database(options: argparse.Namespace) -> None:
    """Create the history and metrics tables in the configured database."""
    settings = DatabaseSettings.from_environment()
    database = Database(build_session("passerby-create-database"), settings)
    database.create_tables()
    if options.data:
        database.load(options.data)


def _run_plan(options: argparse.Namespace) -> None:
    """Run a backfill, report, model or maintenance plan on a directory of input tables."""
    plan = PLANS[options.plan]
    parameters = {
        name: getattr(options, name) for name in _get_optional_parameters(plan)
    }
    spark = build_session(f"passerby-{options.plan}")
    with temporary_tables(spark):
        _write_or_show(plan(spark, options.data, **parameters), options)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        rows.write.parquet(options.result)
    else:
        rows.show(truncate=64)


def _run_on_feed(job: FeedJob, options: argparse.Namespace) -> None:
    if options.mode == "recorded":
        job.run_recorded(options.source)
    elif job.has_replayed():
        raise ValueError(
            f"{options.output} was started with --mode recorded and has to go on that way"
        )
    else:
        _run_stream(
            job,
            stream_feed(job.spark, options.source, backlog_batch_bytes(job.spark)),
            options,
        )


def _run_stream(
    job: FeedJob, stream_df: DataFrame, options: argparse.Namespace
) -> None:
    await_all(
        job.start(stream_df, options.interval if options.mode == "live" else None)
    )
