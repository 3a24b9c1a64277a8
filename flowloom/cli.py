"""The command line: ``python -m flowloom <command> --help``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from inspect import getmembers, isfunction
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from flowloom.operators.anomaly.training import (
    TrainingSettings,
    train_models,
    filter_usable_models,
)
from flowloom.operators.fields import Inspector
from flowloom.operators.flow_json import EXPORT_PROFILES
from flowloom.operators.reports import find_flows
from flowloom.operators.sessionize import MeterSettings
from flowloom.plans.captures import CaptureRun, load_captures
from flowloom.plans.ingest import (
    ERROR_MODES,
    FlowLoader,
    consume_spool,
    ingest_files,
    get_ledger_path,
)
from flowloom.plans.maintenance import compact_date_partitions, expire_date_partitions
from flowloom.queries import (
    anomalies,
    decoding,
    inspection,
    metering,
    records,
    sightings,
    traffic,
)
from flowloom.schemas import TABLE_SCHEMAS
from flowloom.session import build_session
from flowloom.sources.builtin_rules import builtin_field_rules, builtin_label_rules
from flowloom.sources.captures import find_captures, read_capture_list
from flowloom.sources.rules import load_field_rules, load_label_rules
from flowloom.sources.storage import make_archiver, scratch_scope
from flowloom.sources.tables import read_flow_table
from flowloom.streaming.caches import start_cache_mode
from flowloom.streaming.incidents import start_detection
from flowloom.streaming.meter import start_meter
from flowloom.streaming.runner import Pace
from flowloom.streaming.spooling import start_export, start_ingest

Arguments = argparse.Namespace

QUERY_MODULES = (records, metering, inspection, decoding, sightings, anomalies, traffic)

# The options that name a lookup table, each with the table's schema.
LOOKUP_TABLES = {
    "asn_prefixes": "asn_prefixes",
    "country_prefixes": "country_prefixes",
    "models": "anomaly_models",
}


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the modules that return a DataFrame, by name."""
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__
        and function.__annotations__["return"] == "DataFrame"
        and not name.startswith("_")
    }


def _load_lookup_tables(spark: SparkSession, args: Arguments) -> dict[str, DataFrame]:
    paths = {option: getattr(args, option) for option in LOOKUP_TABLES}
    return {
        option: spark.read.schema(TABLE_SCHEMAS[LOOKUP_TABLES[option]]).parquet(path)
        for option, path in paths.items()
        if path
    }


def _build_trigger_settings(args: Arguments) -> Pace:
    return Pace(interval=None if args.once else timedelta(seconds=args.every))


def _build_meter_settings(args: Arguments) -> MeterSettings:
    return MeterSettings(
        timedelta(seconds=args.idle), timedelta(seconds=args.active), args.payload_bytes
    )


def _build_inspector(spark: SparkSession, args: Arguments) -> Inspector:
    def rules(table: str, builtin: Callable[[SparkSession], DataFrame]) -> DataFrame:
        path = getattr(args, table)
        return (
            spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)
            if path
            else builtin(spark)
        )

    labels = rules("label_rules", builtin_label_rules)
    fields = rules("field_rules", builtin_field_rules)
    return Inspector(load_label_rules(labels), load_field_rules(fields))


def _captures(spark: SparkSession, args: Arguments) -> DataFrame:
    if bool(args.files) == bool(args.list):
        raise SystemExit("name the captures either as arguments or with --list")
    if args.list:
        return read_capture_list(spark, args.list, args.sensor_id)
    return find_captures(spark, args.files, args.sensor_id)


def ingest(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load spool files into the flow table; with --archive, move each away once it is stored."""
    settings = {"on_error": args.on_error, **_load_lookup_tables(spark, args)}
    if not args.archive:
        return ingest_files(spark, args.glob, args.table, args.sensor_id, **settings)
    loader = FlowLoader(spark, args.table, **settings)
    return consume_spool(
        spark, args.glob, loader, make_archiver(spark, args.archive), args.sensor_id
    )


def watch(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Run the ingest service on a spool."""
    settings = {
        "sensor_id": args.sensor_id,
        "archive": args.archive,
        "pace": _build_trigger_settings(args),
        **_load_lookup_tables(spark, args),
    }
    return start_ingest(spark, args.glob, args.table, args.checkpoint, **settings)


def captures(spark: SparkSession, args: Arguments) -> DataFrame:
    """Meter the capture files that the flow table lacks, and load their flows into it."""
    loader = FlowLoader(spark, args.table, **_load_lookup_tables(spark, args))
    return load_captures(
        _captures(spark, args),
        args.work,
        loader,
        _build_meter_settings(args),
        args.classify,
    )


def inspect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Meter capture files, and write their labels, extracted values, DNS answers and certificates."""
    run = CaptureRun(_captures(spark, args), args.work, _build_meter_settings(args))
    inspector = _build_inspector(spark, args)
    print(f"writing to {run.inspection_folder(inspector)}")
    return run.inspect(inspector)


def meter(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Run the live meter on a folder of packet files."""
    settings = {
        "settings": _build_meter_settings(args),
        "classify": args.classify,
        "pace": _build_trigger_settings(args),
    }
    return start_meter(spark, args.packets, args.flows, args.checkpoint, **settings)


def cache(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Run cache mode, from a folder of packet files to flow, DNS, certificate and extracted-field files."""
    settings = {
        "inspector": _build_inspector(spark, args),
        "settings": _build_meter_settings(args),
        "pace": _build_trigger_settings(args),
    }
    return start_cache_mode(
        spark, args.packets, args.output, args.checkpoint, **settings
    )


def detect(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Run live detection, from a folder of packet files to a flow table and a table of incidents."""
    if not args.models:
        raise SystemExit("detection needs --models")
    settings = {
        "settings": _build_meter_settings(args),
        "classify": args.classify,
        "pace": _build_trigger_settings(args),
    }
    return start_detection(
        spark,
        args.packets,
        args.output,
        args.checkpoint,
        **settings,
        **_load_lookup_tables(spark, args),
    )


def export(spark: SparkSession, args: Arguments) -> StreamingQuery:
    """Run the export service, from a folder of flow records to a spool; the cache profile needs --payloads."""
    rules = _build_inspector(spark, args).label_rules if args.payloads else None
    return start_export(
        spark,
        args.flows,
        args.spool,
        args.checkpoint,
        args.profile,
        _build_trigger_settings(args),
        args.payloads,
        rules,
    )


def train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train one anomaly model per sensor; save them with --save and pass that folder as --models."""
    return filter_usable_models(
        train_models(
            read_flow_table(spark, args.table), TrainingSettings(model_name=args.name)
        )
    )


def retain(spark: SparkSession, args: Arguments) -> None:
    """Move expired dates out of the flow table and its ledger, and compact the others."""
    for table in (args.table, get_ledger_path(args.table)):
        expired = expire_date_partitions(
            spark,
            table,
            args.as_of,
            make_archiver(spark, f"{args.archive}/expired"),
            args.days,
        )
        replaced = compact_date_partitions(
            spark, table, make_archiver(spark, f"{args.archive}/replaced")
        )
        print(f"{table}: expired {len(expired)} dates and compacted {replaced} files")


def search(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the flows of a UTC time range that meet a SQL condition."""
    start, end = map(datetime.fromisoformat, (args.start, args.end))
    return find_flows(read_flow_table(spark, args.table), start, end, args.where)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a SQL statement in which the flow table is called flow."""
    read_flow_table(spark, args.table).createOrReplaceTempView("flow")
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return discover_queries()[args.name](spark, args.data_dir)


def _build_parser() -> argparse.ArgumentParser:
    shown, naming, loading, streaming = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    metered, classifying, inspecting = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    shown.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of printing it",
    )
    shown.add_argument("--rows", type=int, default=20, help="how many rows to print")
    naming.add_argument(
        "--sensor-id", help="by default, each file's folder names its sensor"
    )
    for option in LOOKUP_TABLES:
        loading.add_argument(f"--{option.replace('_', '-')}", metavar="PARQUET")
    streaming.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="where the service keeps its progress",
    )
    streaming.add_argument("--every", type=float, default=10, metavar="SECONDS")
    streaming.add_argument(
        "--once", action="store_true", help="stop after the files that are there"
    )
    metered.add_argument(
        "--idle",
        type=float,
        default=MeterSettings.idle.total_seconds(),
        metavar="SECONDS",
    )
    metered.add_argument(
        "--active",
        type=float,
        default=MeterSettings.active.total_seconds(),
        metavar="SECONDS",
    )
    metered.add_argument(
        "--payload-bytes",
        type=int,
        default=MeterSettings.payload_bytes,
        metavar="BYTES",
    )
    for option in ("--label-rules", "--field-rules"):
        inspecting.add_argument(
            option, metavar="PARQUET", help="by default, the built-in rules"
        )
    classifying.add_argument(
        "--classify", action="store_true", help="name each flow's application"
    )

    parser = argparse.ArgumentParser(
        prog="flowloom", description="Network flow analytics on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, positionals: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, parents=parents
        )
        added.set_defaults(run=run)
        for name in positionals.split():
            added.add_argument(name)
        return added

    ingesting = command(ingest, "glob table", naming, loading, shown)
    ingesting.add_argument("--archive", metavar="FOLDER")
    ingesting.add_argument("--on-error", choices=ERROR_MODES, default="quarantine")
    command(watch, "glob table", naming, loading, streaming).add_argument(
        "--archive", metavar="FOLDER"
    )
    for reading in (
        command(captures, "table work", naming, loading, metered, classifying, shown),
        command(inspect, "work", naming, metered, inspecting, shown),
    ):
        reading.add_argument("files", nargs="*", help="capture files, folders or globs")
        reading.add_argument(
            "--list", metavar="FILE", help="a text file that names one capture per line"
        )
    command(meter, "packets flows", streaming, metered, classifying)
    command(cache, "packets output", streaming, metered, inspecting)
    command(detect, "packets output", streaming, loading, metered, classifying)
    exporting = command(export, "flows spool", streaming, inspecting)
    exporting.add_argument("--profile", choices=EXPORT_PROFILES, default="default")
    exporting.add_argument("--payloads", metavar="PARQUET")
    command(train, "table", shown).add_argument(
        "--name", default=TrainingSettings.model_name
    )
    retaining = command(retain, "table archive")
    retaining.add_argument("--days", type=int, default=7)
    retaining.add_argument(
        "--as-of", type=date.fromisoformat, default=datetime.now(timezone.utc).date()
    )
    command(search, "table start end", shown).add_argument("--where", default="true")
    command(sql, "table statement", shown)
    querying = command(query, "", shown)
    querying.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument("data_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Spark's own settings come from ``spark-submit`` or ``spark-defaults.conf``."""
    args = _build_parser().parse_args(argv)
    with scratch_scope():
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif isinstance(result, DataFrame) and args.save:
            result.write.parquet(args.save)
        elif isinstance(result, DataFrame):
            result.show(args.rows, truncate=60)
