"""Deliveries of the yearly claims file.

``claim_files`` has one metadata row per file, and ``claim_lines`` holds the file contents. The metadata
determines which jobs to run, so it is collected to the driver. The lines are never collected.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


class MissingDeliveryError(LookupError):
    """Raised when a requested year has no delivery."""


@dataclass(frozen=True)
class Delivery:
    """Metadata for one delivery of a yearly file. ``delivered_at`` is in microseconds since the epoch."""

    file_id: int
    data_year: int
    file_name: str
    delivered_at: int
    header: str

    @property
    def recency(self) -> tuple[int, int]:
        """Sort key for deliveries of the same year. A delivery supersedes those with a lower key."""
        return self.delivered_at, self.file_id


def list_deliveries(
    claim_files_df: DataFrame, newest_per_year: int | None = None
) -> list[Delivery]:
    """Return all deliveries, or the latest ``newest_per_year`` of each year, sorted by year, then oldest first."""
    if newest_per_year:
        recency_window = Window.partitionBy("data_year").orderBy(
            F.desc("delivered_at"), F.desc("file_id")
        )
        ranked_df = claim_files_df.withColumn(
            "age", F.row_number().over(recency_window)
        )
        claim_files_df = ranked_df.filter(F.col("age") <= newest_per_year)
    deliveries_df = claim_files_df.select(
        "file_id", "data_year", "file_name", F.unix_micros("delivered_at"), "header"
    )
    return sorted(
        (Delivery(*row) for row in deliveries_df.collect()),
        key=lambda d: (d.data_year, d.recency),
    )


def get_latest_deliveries(
    claim_files_df: DataFrame, years: Iterable[int] | None = None
) -> list[Delivery]:
    """Return the latest delivery for each of ``years``, which defaults to all delivered years."""
    latest_by_year = {
        delivery.data_year: delivery
        for delivery in list_deliveries(claim_files_df, newest_per_year=1)
    }
    requested_years = sorted(latest_by_year if years is None else set(years))
    missing_years = [year for year in requested_years if year not in latest_by_year]
    if missing_years:
        raise MissingDeliveryError(
            f"No claims file has been delivered for {missing_years}."
        )
    return [latest_by_year[year] for year in requested_years]


def filter_delivery_lines(
    claim_lines_df: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    """Filter lines to the given deliveries and add ``data_year``. The filter is pushed down to the scan."""
    file_ids = [delivery.file_id for delivery in deliveries]
    year_map = F.map_from_arrays(
        F.lit(file_ids).cast("array<bigint>"),
        F.lit([delivery.data_year for delivery in deliveries]).cast("array<int>"),
    )
    return claim_lines_df.filter(F.col("file_id").isin(file_ids)).withColumn(
        "data_year", year_map[F.col("file_id")]
    )
