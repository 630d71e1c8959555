"""Building a year's curated table, from a table of raw claims or from the raw zone."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.operators.audit import find_rejected_claims
from rxledger.operators.curation import curate
from rxledger.operators.selection import head_sample
from rxledger.sources import files
from rxledger.sources.catalog import check_row_count
from rxledger.sources.claim_csv import scan_typed_csv
from rxledger.sources.lake import Lake
from rxledger.sources.results import write_partitioned_by_outcome


@dataclass(frozen=True)
class CurationSummary:
    """Row counts for one curation run. ``output_rows`` is counted from the registered table."""

    status: str
    data_year: int
    input_rows: int
    last_row_id: int | None
    clean_rows: int
    removed_rows: int
    output_rows: int
    output_path: str
    table: str


def _write_curated(
    curated: DataFrame, lake: Lake, year: int, input_rows: int, last_row_id: int | None
) -> CurationSummary:
    table = lake.curated(year)
    clean_rows = table.overwrite(curated)
    output_rows = table.read().count()
    check_row_count(table.name, output_rows, clean_rows)
    summary = CurationSummary(
        status="success",
        data_year=year,
        input_rows=input_rows,
        last_row_id=last_row_id,
        clean_rows=clean_rows,
        removed_rows=input_rows - clean_rows,
        output_rows=output_rows,
        output_path=table.path,
        table=table.name,
    )
    files.write_json(lake.spark, f"{table.path}/_summary.json", asdict(summary))
    return summary


def curate_year(
    raw: DataFrame, lake: Lake, year: int, sample_rows: int = 0
) -> CurationSummary:
    """Overwrite a year's table with the curated ``raw`` claims, register it and validate its row count.

    The summary is saved in the table's directory. For a trial run, ``sample_rows`` limits the input to that many
    rows from the start of the file, before any cleaning.
    """
    sampled = head_sample(raw, sample_rows, "row_id")
    # This scans only one column. A count observed before the write's shuffle would double-count retried tasks.
    input_rows, last_row_id = sampled.agg(F.count("*"), F.max("row_id")).first()
    return _write_curated(
        curate(sampled, year, reread=True), lake, year, input_rows, last_row_id
    )


def curate_landed_year(lake: Lake, year: int, sample: bool = False) -> CurationSummary:
    """Like ``curate_year``, but read the year's verified file, or its sample, from the raw zone."""
    manifest = lake.raw.require(year, sample)
    raw = scan_typed_csv(lake.spark, manifest.landed_path, position="position")
    return _write_curated(
        curate(raw, year, "position"),
        lake,
        year,
        manifest.record_count,
        manifest.last_line_id,
    )


def quarantine_year(raw: DataFrame, lake: Lake, year: int) -> DataFrame:
    """Write the rows rejected by curation, partitioned by reason, and return the quarantine table."""
    return write_partitioned_by_outcome(
        find_rejected_claims(raw).hint("rebalance", "reason"),
        lake.quarantine_path(year),
        "reason",
    )
