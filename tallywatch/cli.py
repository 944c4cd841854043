"""Command-line interface: one subcommand per job, with options derived from the job's parameters."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallywatch.jobs import (
    alerts,
    audience,
    cycle,
    ingest,
    mart,
    profiles,
    reports,
    warehouse,
)
from tallywatch.operators.activity import Population
from tallywatch.plans.catalog import QUERIES
from tallywatch.session import build_session
from tallywatch.sources.inputs import SourceLike, Source, read_input, register_views
from tallywatch.sources.schemas import MART
from tallywatch.sources.warehouse import Connection
from tallywatch.streaming.alerts import AnomalyAlerts
from tallywatch.streaming.answers import UnansweredMessages
from tallywatch.streaming.exports import ExportIngest
from tallywatch.streaming.landing import LandingZone
from tallywatch.streaming.running import BucketMetrics, DeduplicatedKpis, MartUpsert
from tallywatch.streaming.windows import ClosedBuckets, FeedSessions, SenderBursts

STREAMS = {
    "anomaly-alerts": AnomalyAlerts,
    "bucket-metrics": BucketMetrics,
    "closed-buckets": ClosedBuckets,
    "deduplicated-kpis": DeduplicatedKpis,
    "export-ingest": ExportIngest,
    "feed-sessions": FeedSessions,
    "mart-upsert": MartUpsert,
    "sender-bursts": SenderBursts,
    "unanswered-messages": UnansweredMessages,
}


def run_stream(
    spark: SparkSession,
    job: str,
    landing: str,
    target: str,
    every: timedelta | None = None,
    lateness: timedelta | None = None,
    destination: str | None = None,
) -> None:
    """Start or resume a streaming job."""
    optional_args = {"lateness": lateness, "destination": destination}
    job_kwargs = {
        name: value for name, value in optional_args.items() if value is not None
    }
    if (
        unsupported := job_kwargs.keys()
        - inspect.signature(STREAMS[job]).parameters.keys()
    ):
        raise SystemExit(f"the job {job} takes no --{min(unsupported)}")
    STREAMS[job](LandingZone(spark, landing), target, **job_kwargs).run(every)


def send_heartbeat(spark: SparkSession, landing: str, run_time: datetime) -> None:
    """Signal to the streaming jobs that all data ingested up to the run time has landed."""
    LandingZone(spark, landing).heartbeat(run_time)


def run_query(
    spark: SparkSession, name: str, source: SourceLike, output: str | None = None
) -> None:
    """Run a named query."""
    _write_or_show(QUERIES[name](spark, source), output)


def run_sql(
    spark: SparkSession, statement: str, source: SourceLike, output: str | None = None
) -> None:
    """Run an ad-hoc Spark SQL query against the source tables."""
    register_views(spark, source)
    _write_or_show(spark.sql(statement), output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show(truncate=False)
    else:
        df.write.parquet(output)


def publish_days(
    spark: SparkSession,
    source: SourceLike,
    first_day: date,
    last_day: date,
    connection: Connection,
) -> None:
    """Append a date range of the mart to an external SQL database."""
    mart_df = read_input(spark, source, MART).filter(
        col("event_date").between(first_day, last_day)
    )
    warehouse.publish_mart(mart_df, connection)


COMMANDS = {
    "pull-events": warehouse.pull_events,
    "load-mart": mart.load_yesterday,
    "backfill-mart": mart.backfill,
    "refresh-mart": mart.refresh_late_days,
    "publish-mart": publish_days,
    "feed-report": reports.feed_report,
    "messenger-report": reports.messenger_report,
    "load-and-chart": reports.load_and_chart,
    "replay-reports": reports.replay_reports,
    "alerts": alerts.run_alerts,
    "poll-alerts": warehouse.poll_alerts,
    "catch-up-alerts": alerts.catch_up_alerts,
    "daily-cycle": cycle.daily_cycle,
    "replay-alerts": alerts.replay_alerts,
    "ingest-exports": ingest.ingest_exports,
    "compact-feed": ingest.compact_feed,
    "profile-quality": ingest.profile_quality,
    "update-profiles": profiles.update_profiles,
    "sketch-audience": audience.sketch_audience,
    "stream": run_stream,
    "heartbeat": send_heartbeat,
    "query": run_query,
    "sql": run_sql,
}


def utc_time(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp as naive UTC. A timestamp without an offset is assumed to be UTC."""
    parsed = (
        datetime.now(timezone.utc) if text == "now" else datetime.fromisoformat(text)
    )
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def seconds(text: str) -> timedelta:
    """Parse an integer number of seconds as a ``timedelta``."""
    return timedelta(seconds=int(text))


def connection_file(path: str) -> Connection:
    """Read connection settings from a JSON file, which keeps credentials off the command line."""
    options = json.loads(Path(path).read_text())
    connections = options.pop("connections", Connection.connections)
    return Connection(options.pop("url"), options, connections)


OPTIONS = {
    "source": {"help": "folder of the input tables, or catalog:NAMESPACE"},
    "adapt": {
        "action": "store_true",
        "help": "accept other integer sizes, and no post_id or ingested_at",
    },
    "target": {
        "help": "folder of the tables that the job writes; for the mart also catalog:NAMESPACE"
    },
    "feed_table": {"help": "catalog name of the feed's events"},
    "message_table": {"help": "catalog name of the messages"},
    "mart_table": {"help": "catalog name of the mart, which is created if absent"},
    "run_time": {"type": utc_time, "help": "ISO time that the run is for, or 'now'"},
    "first_day": {"type": date.fromisoformat, "help": "first day, as YYYY-MM-DD"},
    "last_day": {"type": date.fromisoformat, "help": "last day, included"},
    "days": {"type": int, "help": "number of complete days to cover"},
    "population": {
        "type": Population,
        "help": "whose messages count: 'everyone' or 'feed-users'",
    },
    "estimate": {
        "action": "store_true",
        "help": "estimate distinct correspondents with sketches",
    },
    "append": {
        "action": "store_true",
        "help": "add the day to the mart instead of replacing it",
    },
    "mart_folder": {"help": "folder of the mart, if it is not in the source"},
    "destination": {
        "help": "where notifications go instead of the default destination"
    },
    "template": {"help": "wording of the notification; by default %(default)r"},
    "fill_gaps": {
        "action": "store_true",
        "help": "count empty buckets as zeros, so outages alert",
    },
    "factor": {"type": float, "help": "width of the fences in interquartile ranges"},
    "history": {
        "type": int,
        "help": "number of earlier buckets that fences are built from",
    },
    "connection": {
        "type": connection_file,
        "help": "JSON file with the JDBC url, login and other options",
    },
    "job": {"choices": sorted(STREAMS), "help": "the streaming job"},
    "landing": {"help": "folder in which input files arrive"},
    "lateness": {
        "type": seconds,
        "help": "seconds that a watermarked job waits for a row",
    },
    "every": {
        "type": seconds,
        "help": "seconds between batches; by default, catch up and stop",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "statement": {"help": "a SELECT statement"},
    "output": {
        "help": "new folder for the result as Parquet; by default, show its first rows"
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tallywatch", description="Product analytics jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            is_required = parameter.default is inspect.Parameter.empty
            flag_kwargs = (
                {"required": True} if is_required else {"default": parameter.default}
            )
            flag = f"--{parameter.name.replace('_', '-')}"
            subparser.add_argument(flag, **flag_kwargs, **OPTIONS[parameter.name])
            if parameter.name == "source":
                subparser.add_argument("--adapt", **OPTIONS["adapt"])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    if "source" in arguments and arguments.pop("adapt"):
        arguments["source"] = Source(arguments["source"], adapt=True)
    COMMANDS[command](build_session(f"tallywatch {command}"), **arguments)
