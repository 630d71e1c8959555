"""Command-line interface. Each command runs one job and prints its summary as JSON."""

import argparse
import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rxledger.operators.boosting import BoostingSettings
from rxledger.operators.cost_model import FOLDS
from rxledger.operators.reports import ROW_MEAN_REPORTS, WEIGHTED_REPORTS
from rxledger.plans import (
    curation,
    exports,
    intake,
    landing,
    reload,
    revisions,
    scoring,
    study,
    training,
    yearly_load,
)
from rxledger.queries import all_queries
from rxledger.queries.inputs import (
    CLAIMS_YEAR,
    read_delivered_files,
    raw_claims,
    read_uncleaned_claims,
)
from rxledger.session import build_session
from rxledger.sources.lake import Lake
from rxledger.sources.model_store import load_cost_model
from rxledger.sources.tables import read_table, stream_table, table_path
from rxledger.streaming import loads, totals
from rxledger.streaming.common import StreamSettings
from rxledger.streaming.scoring import score_batch_stream, score_request_stream

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], Any]

_OPTIONS = {
    "--tables": {"required": True, "help": "folder of the input tables"},
    "--csv": {"required": True, "help": "a claims file with a header"},
    "--root": {
        "required": True,
        "help": "root folder of the raw zone and the stored tables",
    },
    "--database": {
        "default": Lake.database,
        "help": "catalog database of the stored tables",
    },
    "--format": {
        "default": Lake.format,
        "choices": ["parquet", "orc"],
        "help": "file format of the stored tables",
    },
    "--rows-per-file": {
        "type": int,
        "default": Lake.rows_per_file,
        "help": "fewer make a small merge cheaper",
    },
    "--year": {
        "type": int,
        "default": CLAIMS_YEAR,
        "help": "the year that the claims cover",
    },
    "--years": {"type": int, "nargs": "+", "help": "by default, all delivered years"},
    "--sample-rows": {
        "type": int,
        "default": 0,
        "help": "take only the first so many rows; 0 takes all",
    },
    "--output": {
        "required": True,
        "help": "folder in which the job writes or replaces its own results",
    },
    "--row-mean": {
        "action": "store_true",
        "help": "average cost per claim over rows instead of claims",
    },
    "--model": {"required": True, "help": "folder of the cost model"},
    "--trees": {
        "type": int,
        "default": BoostingSettings.trees,
        "help": "number of boosted trees",
    },
    "--folds": {
        "type": int,
        "default": FOLDS,
        "help": "folds of the cross-validation; 0 skips it",
    },
    "--text": {"help": "part of a name or number, in any case"},
    "--top": {"type": int, "default": 100, "help": "most results to show"},
    "--segments": {"nargs": "+", "help": "by default, all segments"},
    "--states": {"nargs": "+", "help": "by default, all states"},
    "--specialties": {"nargs": "+", "help": "by default, all specialties"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the stream keeps its progress",
    },
    "--every": {
        "help": "trigger interval such as '1 minute'; by default, stop once caught up"
    },
    "--remember-for": {
        "help": "how long to recognize copies of a call, such as '30 days'; by default, forever"
    },
    "--files-per-batch": {"type": int, "help": "most input files in one micro-batch"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "a function of rxledger.queries",
    },
}
_LAKE = ("--root", "--database", "--format", "--rows-per-file")
_STREAM = ("--tables", "--checkpoint", "--every", "--files-per-batch")

_COMMANDS: dict[str, tuple[Job, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Job], Job]:
    def decorator(job: Job) -> Job:
        _COMMANDS[name] = job, options
        return job

    return decorator


def _create_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.root, args.database, args.format, args.rows_per_file)


def _read_stream(spark: SparkSession, args: Arguments, table: str) -> DataFrame:
    return stream_table(spark, args.tables, table, args.files_per_batch)


def _stream_settings(args: Arguments) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.every, vars(args).get("remember_for"))


def _count_by(df: DataFrame, column: str) -> dict[str, int]:
    return dict(df.groupBy(column).count().collect())


@_register_command("import", "--csv", "--tables")
def _import(spark: SparkSession, args: Arguments) -> dict:
    """Create the raw claims table from a CSV file."""
    return {"rows": intake.import_claims(spark, args.csv, args.tables)}


@_register_command("deliver", "--csv", "--tables", "--year")
def _deliver(spark: SparkSession, args: Arguments) -> dict:
    """Add a CSV file as a year's latest delivery."""
    return {"file_id": intake.add_delivery(spark, args.csv, args.tables, args.year)}


@_register_command("land", "--tables", *_LAKE, "--years", "--sample-rows")
def _land(spark: SparkSession, args: Arguments) -> list:
    """Copy each year's current delivery, or a sample of it, to the raw zone."""
    raw_zone = _create_lake(spark, args).raw
    return landing.land_years(
        *read_delivered_files(spark, args.tables),
        raw_zone,
        args.years,
        args.sample_rows,
    )


@_register_command("audit", "--tables", *_LAKE)
def _audit(spark: SparkSession, args: Arguments) -> list:
    """Compare every delivery with the raw zone."""
    findings = landing.audit_raw_zone(
        *read_delivered_files(spark, args.tables), _create_lake(spark, args).raw
    )
    return [finding.asDict() for finding in findings.collect()]


@_register_command("load", "--tables", *_LAKE, "--years", "--sample-rows")
def _load(spark: SparkSession, args: Arguments) -> list:
    """Land, curate and validate delivered years, skipping those that are up to date."""
    lake = _create_lake(spark, args)
    return yearly_load.load_years(
        *read_delivered_files(spark, args.tables), lake, args.years, args.sample_rows
    )


@_register_command("reload", "--tables", *_LAKE)
def _reload(spark: SparkSession, args: Arguments) -> list:
    """Load every delivery in order. A failed load leaves that year's last valid table in place."""
    return reload.reload_years(
        *read_delivered_files(spark, args.tables), _create_lake(spark, args)
    )


@_register_command("curate", "--tables", *_LAKE, "--year", "--sample-rows")
def _curate(spark: SparkSession, args: Arguments) -> curation.CurationSummary:
    """Build a year's curated table from the raw claims."""
    return curation.curate_year(
        raw_claims(spark, args.tables),
        _create_lake(spark, args),
        args.year,
        args.sample_rows,
    )


@_register_command("quarantine", "--tables", *_LAKE, "--year")
def _quarantine(spark: SparkSession, args: Arguments) -> dict:
    """Store the raw rows that curation removes."""
    return _count_by(
        curation.quarantine_year(
            raw_claims(spark, args.tables), _create_lake(spark, args), args.year
        ),
        "reason",
    )


@_register_command("merge", "--tables", *_LAKE, "--year")
def _merge(spark: SparkSession, args: Arguments) -> dict:
    """Upsert the claim revisions into a year's curated table."""
    states = revisions.merge_revisions(
        read_table(spark, args.tables, "claim_revisions"),
        _create_lake(spark, args),
        args.year,
    )
    return {"changed_states": states}


@_register_command("profile", *_LAKE, "--year")
def _profile(spark: SparkSession, args: Arguments) -> dict:
    """Build the prescriber profile table from a year's curated table."""
    lake = _create_lake(spark, args)
    return {
        "prescribers": revisions.write_profiles(
            lake.curated(args.year).open(), lake, args.year
        )
    }


@_register_command("refresh-profiles", "--tables", *_LAKE, "--year")
def _refresh_profiles(spark: SparkSession, args: Arguments) -> dict:
    """After a merge, recompute the stored profiles affected by the revisions."""
    lake = _create_lake(spark, args)
    revisions_df = read_table(spark, args.tables, "claim_revisions")
    refreshed = revisions.refresh_profiles(
        lake.curated(args.year).open(), revisions_df, lake, args.year
    )
    return _count_by(refreshed, "refresh_status")


@_register_command("report-raw", "--tables", "--year", "--output", "--row-mean")
def _report_raw(spark: SparkSession, args: Arguments) -> list:
    """Export the five spend reports from the uncleaned claims."""
    reports = ROW_MEAN_REPORTS if args.row_mean else WEIGHTED_REPORTS
    return exports.export_reports(
        read_uncleaned_claims(spark, args.tables), args.year, args.output, reports
    )


@_register_command("report-curated", *_LAKE, "--year", "--output", "--row-mean")
def _report_curated(spark: SparkSession, args: Arguments) -> list:
    """Export the five spend reports from a year's curated table."""
    reports = ROW_MEAN_REPORTS if args.row_mean else WEIGHTED_REPORTS
    return exports.export_reports(
        _create_lake(spark, args).curated(args.year).open(),
        args.year,
        args.output,
        reports,
    )


@_register_command("report-landed", *_LAKE, "--years", "--output")
def _report_landed(spark: SparkSession, args: Arguments) -> list:
    """Export the five row-mean reports directly from each year's landed CSV."""
    raw_zone = _create_lake(spark, args).raw
    landed_paths = {
        year: raw_zone.require(year).landed_path
        for year in args.years or raw_zone.years()
    }
    return exports.export_file_reports(spark, landed_paths, args.output)


@_register_command("segment", *_LAKE, "--year", "--output")
def _segment(spark: SparkSession, args: Arguments) -> dict:
    """Segment the prescribers in a year's curated table."""
    _, best = study.segment_prescribers(
        _create_lake(spark, args).curated(args.year).open(), args.output
    )
    clusters = best.clustering
    return {
        "k": clusters.k,
        "silhouette": best.silhouette,
        "names": clusters.names,
        "sizes": clusters.sizes,
    }


@_register_command("store-segments", *_LAKE, "--year")
def _store_segments(spark: SparkSession, args: Arguments) -> dict:
    """Build the searchable table of prescribers with their names and segments."""
    lake = _create_lake(spark, args)
    return {
        "prescribers": study.write_segments(
            lake.curated(args.year).open(), lake, args.year
        )
    }


@_register_command(
    "search",
    *_LAKE,
    "--year",
    "--text",
    "--top",
    "--segments",
    "--states",
    "--specialties",
)
def _search(spark: SparkSession, args: Arguments) -> list:
    """Search the stored segments for the top prescribers by spend."""
    table = _create_lake(spark, args).segments(args.year)
    matches = study.search_segments(
        table, args.text, args.top, args.segments, args.states, args.specialties
    )
    return [match.asDict() for match in matches.collect()]


@_register_command("study", *_LAKE, "--year", "--output")
def _study(spark: SparkSession, args: Arguments) -> dict:
    """Run the segmentation and cohort study on a year's curated table."""
    return study.run_study(
        _create_lake(spark, args).curated(args.year).open(), args.output
    )


@_register_command("train", "--tables", "--model", "--trees", "--folds")
def _train(spark: SparkSession, args: Arguments) -> dict:
    """Train, evaluate and save the cost model."""
    claims = read_uncleaned_claims(spark, args.tables)
    source = table_path(args.tables, "raw_claims")
    return training.train_model(
        claims, args.model, source, BoostingSettings(trees=args.trees), args.folds
    ).metadata


@_register_command("train-csv", "--csv", "--model", "--trees", "--folds")
def _train_csv(spark: SparkSession, args: Arguments) -> dict:
    """Train, evaluate and save the cost model directly from a claims CSV, regardless of column order."""
    settings = BoostingSettings(trees=args.trees)
    return training.train_from_csv(
        spark, args.csv, args.model, settings=settings, folds=args.folds, line_end=None
    )


@_register_command("model-info", "--model")
def _model_info(spark: SparkSession, args: Arguments) -> dict:
    """Check that the saved cost model loads, and show its metadata."""
    return load_cost_model(spark, args.model).metadata


@_register_command("score-requests", "--tables", "--model", "--output")
def _score_requests(spark: SparkSession, args: Arguments) -> dict:
    """Score the logged single requests."""
    requests = read_table(spark, args.tables, "cost_requests")
    return _count_by(
        scoring.run_request_scoring(requests, args.model, args.output), "status"
    )


@_register_command("score-batches", "--tables", "--model", "--output")
def _score_batches(spark: SparkSession, args: Arguments) -> dict:
    """Score each logged batch request as a unit."""
    batches = read_table(spark, args.tables, "cost_request_batches")
    return _count_by(
        scoring.run_batch_scoring(batches, args.model, args.output), "status"
    )


@_register_command("score-items", "--tables", "--model", "--output")
def _score_items(spark: SparkSession, args: Arguments) -> dict:
    """Score the items of the logged batch requests individually."""
    batches = read_table(spark, args.tables, "cost_request_batches")
    return _count_by(
        scoring.filter_accepted_items(
            scoring.run_batch_item_scoring(batches, args.model, args.output)
        ),
        "status",
    )


@_register_command("stream-requests", *_STREAM, "--remember-for", "--model", "--output")
def _stream_requests(spark: SparkSession, args: Arguments) -> None:
    """Score single requests as they arrive."""
    requests = _read_stream(spark, args, "cost_requests")
    score_request_stream(
        requests, args.model, args.output, _stream_settings(args)
    ).query.awaitTermination()


@_register_command("stream-items", *_STREAM, "--remember-for", "--model", "--output")
def _stream_items(spark: SparkSession, args: Arguments) -> None:
    """Score the items of batch requests as they arrive."""
    batches = _read_stream(spark, args, "cost_request_batches")
    score_batch_stream(
        batches, args.model, args.output, _stream_settings(args)
    ).query.awaitTermination()


@_register_command("stream-outcomes", *_STREAM, "--remember-for", "--output")
def _stream_outcomes(spark: SparkSession, args: Arguments) -> None:
    """Track hourly counts of accepted and rejected requests."""
    requests = _read_stream(spark, args, "cost_requests")
    totals.track_request_outcomes(
        requests, args.output, _stream_settings(args)
    ).query.awaitTermination()


@_register_command("stream-spend", *_STREAM, "--output")
def _stream_spend(spark: SparkSession, args: Arguments) -> None:
    """Track cumulative spend per drug."""
    raw_claims = _read_stream(spark, args, "raw_claims")
    totals.track_drug_spend(
        raw_claims, args.output, _stream_settings(args)
    ).query.awaitTermination()


@_register_command("stream-load", *_STREAM, *_LAKE)
def _stream_load(spark: SparkSession, args: Arguments) -> None:
    """Load claims files as their delivery records arrive."""
    deliveries = _read_stream(spark, args, "claim_files")
    loads.start_delivery_load_stream(
        deliveries, args.tables, _create_lake(spark, args), _stream_settings(args)
    ).awaitTermination()


@_register_command("stream-merge", *_STREAM, *_LAKE, "--year")
def _stream_merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert claim revisions as they arrive."""
    revisions_df = _read_stream(spark, args, "claim_revisions")
    lake = _create_lake(spark, args)
    loads.start_revision_upsert_stream(
        revisions_df, lake, args.year, _stream_settings(args)
    ).awaitTermination()


@_register_command("query", "name", "--tables", "--output")
def _query(spark: SparkSession, args: Arguments) -> dict:
    """Run any query and write its result as Parquet."""
    path = f"{args.output}/{args.name}"
    all_queries()[args.name](spark, args.tables).write.mode("overwrite").parquet(path)
    return {"rows": spark.read.parquet(path).count(), "output_path": path}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="rxledger", description="Prescription-claims analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    args = build_parser().parse_args(argv)
    summary = args.job(SparkSession.getActiveSession() or build_session(), args)
    if summary is not None:
        print(
            json.dumps(
                summary,
                indent=2,
                default=lambda value: (
                    asdict(value) if is_dataclass(value) else str(value)
                ),
            )
        )
