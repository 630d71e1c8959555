"""Resumable yearly load that copies, transforms and validates each year's latest delivery.

Completion markers are written only after a step succeeds: the copy writes a manifest, and the validation writes a
receipt in the table's folder, which is deleted when the table is overwritten. Reruns use them to skip completed steps.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.money import spend
from rxledger.plans.curation import curate_landed_year
from rxledger.plans.landing import land
from rxledger.runtime import map_concurrently
from rxledger.sources import files
from rxledger.sources.catalog import check_row_count
from rxledger.sources.deliveries import Delivery, get_latest_deliveries
from rxledger.sources.lake import Lake
from rxledger.sources.raw_zone import LandingError, RawZone
from rxledger.sources.run_log import RunLog


@dataclass(frozen=True)
class LoadReceipt:
    """Record of the delivery loaded into a year's table and its validation metrics."""

    data_year: int
    file_id: int
    delivered_at: int
    sample_rows: int
    status: str
    input_rows: int
    clean_rows: int
    removed_rows: int
    output_rows: int
    total_spend: float
    output_path: str

    def covers(self, delivery: Delivery, sample_rows: int) -> bool:
        """Return whether the table already holds this delivery with the same sample size, or a newer delivery."""
        loaded_recency = (self.delivered_at, self.file_id)
        return loaded_recency > delivery.recency or (
            loaded_recency == delivery.recency and self.sample_rows == sample_rows
        )


def _receipt_path(lake: Lake, year: int) -> str:
    return f"{lake.curated(year).path}/_receipt.json"


def read_receipt(lake: Lake, year: int) -> LoadReceipt | None:
    """Return the load receipt for a year's table, or None if no load has completed."""
    receipt_data = files.read_json(lake.spark, _receipt_path(lake, year))
    return LoadReceipt(**receipt_data) if receipt_data else None


def _is_landed(delivery: Delivery, raw_zone: RawZone, sample_rows: int) -> bool:
    """Return whether a previous run's copy can be reused. Invalidates the manifest if the copy is corrupted."""
    manifest = raw_zone.manifest(delivery.data_year, sample=sample_rows > 0)
    if manifest is None or (manifest.file_id, manifest.sample_rows) != (
        delivery.file_id,
        sample_rows,
    ):
        return False
    try:
        raw_zone.verify(manifest)
    except LandingError:
        raw_zone.void_manifest(manifest.data_year, manifest.is_sample)
        return False
    return True


def _load_year(
    claim_lines: DataFrame,
    delivery: Delivery,
    lake: Lake,
    sample_rows: int,
    log: RunLog,
) -> LoadReceipt:
    year = delivery.data_year
    is_sample = sample_rows > 0
    table = lake.curated(year)
    log_context = {"data_year": year, "file_id": delivery.file_id}
    receipt = read_receipt(lake, year)
    if receipt and receipt.covers(delivery, sample_rows):
        table.register()
        for step in ("copy", "transform", "validate"):
            log.skip(step, **log_context)
        return receipt

    if _is_landed(delivery, lake.raw, sample_rows):
        log.skip("copy", **log_context)
    else:
        with log.activity("copy", **log_context):
            land(claim_lines, delivery, lake.raw, sample_rows)
    with log.activity("transform", **log_context):
        summary = curate_landed_year(lake, year, is_sample)
    with log.activity("validate", **log_context):
        output_rows, total_spend = table.read().agg(F.count("*"), spend()).first()
        check_row_count(table.name, output_rows, summary.clean_rows)
        receipt = LoadReceipt(
            data_year=year,
            file_id=delivery.file_id,
            delivered_at=delivery.delivered_at,
            sample_rows=sample_rows,
            status="success",
            input_rows=summary.input_rows,
            clean_rows=summary.clean_rows,
            removed_rows=summary.removed_rows,
            output_rows=output_rows,
            total_spend=total_spend or 0.0,
            output_path=table.path,
        )
        files.write_json(lake.spark, _receipt_path(lake, year), asdict(receipt))
    return receipt


def load_deliveries(
    claim_lines: DataFrame,
    deliveries: Sequence[Delivery],
    lake: Lake,
    sample_rows: int = 0,
) -> list[LoadReceipt]:
    """Load deliveries for different years concurrently, and write a run log on success or failure.

    A failure in one year does not stop the others; the error is raised after they finish.
    """
    parameters = {
        "years": [delivery.data_year for delivery in deliveries],
        "sample_rows": sample_rows,
    }
    log = RunLog(lake.spark, lake.logs_path, "load", parameters)
    with log.run():
        return map_concurrently(
            lake.spark,
            lambda d: _load_year(claim_lines, d, lake, sample_rows, log),
            deliveries,
        )


def load_years(
    claim_files: DataFrame,
    claim_lines: DataFrame,
    lake: Lake,
    years: Iterable[int] | None = None,
    sample_rows: int = 0,
) -> list[LoadReceipt]:
    """Load the latest delivery for each of ``years`` (all years by default) into its curated table."""
    return load_deliveries(
        claim_lines, get_latest_deliveries(claim_files, years), lake, sample_rows
    )
