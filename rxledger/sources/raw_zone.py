"""The raw zone, which stores each year's current delivery unmodified.

<root>/raw/source=cms/year=2022/claims_2022.csv/          the full file, as numbered part files
<root>/raw/source=cms/year=2022/claims_2022_sample.csv/   a sample of its first records, for trial runs
<root>/raw/manifests/source=cms/claims_2022.json          written after the copy is verified
"""

import zlib
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxledger.sources import files
from rxledger.sources.claim_csv import (
    BYTE_ORDER_MARK,
    LINE_FEED,
    line_totals,
    unescape_line_feeds,
)


class LandingError(RuntimeError):
    """Raised when landed data is missing or doesn't match the delivery."""


@dataclass(frozen=True)
class Manifest:
    """Metadata for a landed file. Records are non-blank lines. Sizes count the header once, not per part file."""

    data_year: int
    file_id: int
    source_file: str
    landed_path: str
    header: str
    line_count: int
    record_count: int
    last_line_id: int | None
    checksum: int
    size_bytes: int
    file_size_mb: float
    is_sample: bool
    sample_rows: int
    uploaded_at: str
    job: str = "rxledger"
    step: str = "land"


@dataclass(frozen=True)
class RawZone:
    """The raw zone for a single data source under ``root``."""

    spark: SparkSession
    root: str
    source: str = "cms"

    def data_path(self, year: int, sample: bool = False) -> str:
        """Return the data folder for a year's full file or sample."""
        return f"{self.root}/raw/source={self.source}/year={year}/{self._stem(year, sample)}.csv"

    def manifest_path(self, year: int, sample: bool = False) -> str:
        """Return the manifest path for a year's full file or sample."""
        return f"{self._manifests}/{self._stem(year, sample)}.json"

    @property
    def _manifests(self) -> str:
        return f"{self.root}/raw/manifests/source={self.source}"

    @staticmethod
    def _stem(year: int, sample: bool) -> str:
        return f"claims_{year}_sample" if sample else f"claims_{year}"

    def manifest(self, year: int, sample: bool = False) -> Manifest | None:
        """Return the manifest of the last verified landing, or None if there isn't one."""
        document = files.read_json(self.spark, self.manifest_path(year, sample))
        return Manifest(**document) if document else None

    def years(self) -> list[int]:
        """Return the years whose full file has been landed and verified."""
        documents = (
            files.read_json(self.spark, path)
            for path in files.list_visible_files(self.spark, self._manifests)
        )
        return sorted(
            document["data_year"]
            for document in documents
            if document and not document["is_sample"]
        )

    def require(self, year: int, sample: bool = False) -> Manifest:
        """Return the manifest, raising ``LandingError`` if it is missing."""
        manifest = self.manifest(year, sample)
        if manifest is None:
            raise LandingError(
                f"No verified file is landed at {self.data_path(year, sample)}."
            )
        return manifest

    def write_manifest(self, manifest: Manifest) -> None:
        """Write the manifest for a verified landing."""
        path = self.manifest_path(manifest.data_year, manifest.is_sample)
        files.write_json(self.spark, path, asdict(manifest))

    def void_manifest(self, year: int, sample: bool = False) -> None:
        """Invalidate the manifest before its data is overwritten."""
        if self.manifest(year, sample):
            files.write_json(self.spark, self.manifest_path(year, sample), None)

    def read_lines(self, path: str) -> DataFrame:
        """Read all lines under ``path`` into a ``value`` column, including blank lines and part file headers."""
        if not any(files.list_visible_files(self.spark, path)):
            raise LandingError(f"Nothing is landed at {path}.")
        return self.spark.read.text(path, lineSep=LINE_FEED).withColumn(
            "value", unescape_line_feeds(F.col("value"))
        )

    def verify(self, manifest: Manifest) -> None:
        """Re-read the landed files and raise if their line count, size or checksum differs from ``manifest``."""
        landed_df = self.read_lines(manifest.landed_path)
        part_count = len(landed_df.inputFiles())
        header_bytes = manifest.header.removeprefix(BYTE_ORDER_MARK).encode()
        totals = landed_df.agg(*line_totals("value")).first()
        actual = (
            totals.line_count - part_count,
            totals.line_bytes
            - part_count * (len(header_bytes) + 1)
            + len(manifest.header.encode())
            + 1,
            int(totals.checksum) - part_count * zlib.crc32(header_bytes),
        )
        expected = (manifest.line_count, manifest.size_bytes, manifest.checksum)
        if actual != expected:
            raise LandingError(
                f"{manifest.landed_path} differs from delivery {manifest.file_id}: "
                f"its lines, bytes and checksum are {actual} instead of {expected}."
            )
