"""Data lake layout: the tables and paths that jobs use under a single root folder."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from rxledger.runtime import new_folder, new_id
from rxledger.schema import CURATED_TYPES, PROFILE_TYPES, REVISION_TYPES, SEGMENT_TYPES
from rxledger.sources.catalog import PartitionedTable
from rxledger.sources.raw_zone import RawZone


@dataclass(frozen=True)
class Lake:
    """A data lake, defined by its root folder, catalog database and file write settings."""

    spark: SparkSession
    root: str
    database: str = "claims"
    format: str = "parquet"
    rows_per_file: int = PartitionedTable.rows_per_file

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the shared folder, with its own database."""
        return cls(spark, new_folder(spark, "lake"), f"claims_{new_id()}")

    @property
    def raw(self) -> RawZone:
        """The raw zone containing the delivered files."""
        return RawZone(self.spark, self.root)

    def curated(self, year: int) -> PartitionedTable:
        """Return the curated claims table for ``year``, partitioned by state."""
        return self._table("curated_claims", year, CURATED_TYPES, "prescriber_state")

    def revised(self, year: int) -> PartitionedTable:
        """Return the ``curated`` table with its revision columns, which are null for unrevised rows."""
        return self._table(
            "curated_claims", year, CURATED_TYPES | REVISION_TYPES, "prescriber_state"
        )

    def profiles(self, year: int) -> PartitionedTable:
        """Return the prescriber profiles table for ``year``, partitioned by state."""
        return self._table(
            "prescriber_profiles", year, PROFILE_TYPES, "prescriber_state"
        )

    def segments(self, year: int) -> PartitionedTable:
        """Return the table of prescriber names, profiles and segments for ``year``, partitioned by state."""
        return self._table(
            "prescriber_segments", year, SEGMENT_TYPES, "prescriber_state"
        )

    def quarantine_path(self, year: int) -> str:
        """Return the quarantine path for raw rows rejected during curation."""
        return f"{self.root}/quarantine/claims/year={year}"

    def ignored_revisions_path(self, year: int) -> str:
        """Return the quarantine path for revisions that failed claim validation."""
        return f"{self.root}/quarantine/revisions/year={year}"

    @property
    def logs_path(self) -> str:
        """The folder containing the run logs."""
        return f"{self.root}/logs"

    def _table(
        self, name: str, year: int, columns: dict[str, str], partition_by: str
    ) -> PartitionedTable:
        table = f"{name}_{year}"
        folder = f"processed/{name}/year={year}"
        return PartitionedTable(
            self.spark,
            self.database,
            table,
            self.root,
            folder,
            columns,
            partition_by,
            self.format,
            self.rows_per_file,
        )
