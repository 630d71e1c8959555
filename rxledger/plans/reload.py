"""Reload the curated tables one delivery at a time, so readers always see the last valid delivery."""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxledger.functions.money import spend
from rxledger.operators.curation import curate
from rxledger.operators.file_checks import has_expected_header
from rxledger.runtime import map_concurrently
from rxledger.sources.catalog import PartitionedTable
from rxledger.sources.claim_csv import parse_typed_lines
from rxledger.sources.deliveries import Delivery, filter_delivery_lines, list_deliveries
from rxledger.sources.lake import Lake


@dataclass(frozen=True)
class ReloadAttempt:
    """State of a year's table just before and after a publish attempt. Values are None if the table does not exist.

    ``status`` is 'published', 'failed' for an invalid header, or 'skipped' if a previous run already published
    this delivery or a newer one.
    """

    file_id: int
    data_year: int
    status: str
    previous_rows: int | None
    previous_spend: float | None
    served_file_id: int | None
    served_rows: int | None
    served_spend: float | None


def _get_row_count_and_spend(
    table: PartitionedTable,
) -> tuple[int | None, float | None]:
    if not table.spark.catalog.tableExists(table.name):
        return None, None
    row_count, total_spend = table.read().agg(F.count("*"), spend()).first()
    return row_count, total_spend or 0.0


def reload_delivery(
    claim_lines: DataFrame, delivery: Delivery, has_valid_header: bool, lake: Lake
) -> ReloadAttempt:
    """Replace a year's curated table with a delivery that has a valid header and is newer than the published one."""
    table = lake.curated(delivery.data_year)
    if has_valid_header and tuple(table.origin().get("recency", ())) < delivery.recency:
        curated = curate(
            parse_typed_lines(filter_delivery_lines(claim_lines, [delivery])),
            delivery.data_year,
            "line_id",
        )
        with table.replacement(
            curated, {"file_id": delivery.file_id, "recency": delivery.recency}
        ):
            previous = _get_row_count_and_spend(table)
        status = "published"
        served = _get_row_count_and_spend(table)
    else:
        status = "skipped" if has_valid_header else "failed"
        previous = served = _get_row_count_and_spend(table)
    return ReloadAttempt(
        delivery.file_id,
        delivery.data_year,
        status,
        *previous,
        table.origin().get("file_id"),
        *served
    )


def reload_years(
    claim_files: DataFrame, claim_lines: DataFrame, lake: Lake
) -> list[ReloadAttempt]:
    """Attempt to reload each year's deliveries from oldest to newest. Years are loaded concurrently."""
    valid_ids = {
        delivery.file_id
        for delivery in list_deliveries(claim_files.filter(has_expected_header()))
    }

    def reload_year(deliveries: list[Delivery]) -> list[ReloadAttempt]:
        table = lake.curated(deliveries[0].data_year)
        if table.exists() or table.is_changing():
            table.recover()
        return [
            reload_delivery(claim_lines, delivery, delivery.file_id in valid_ids, lake)
            for delivery in deliveries
        ]

    year_groups = [
        list(group)
        for _, group in groupby(list_deliveries(claim_files), lambda d: d.data_year)
    ]
    return [
        attempt
        for attempts in map_concurrently(lake.spark, reload_year, year_groups)
        for attempt in attempts
    ]
