"""Partitioned tables that are registered in the catalog.

New rows are written once, to a staging folder beside the table, and committed by renaming. The renames are logged
to an intent file first, so the next job can finish an interrupted commit. Replaced files are kept in ``retired``.
"""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxledger.runtime import limit_shuffle_partition_size, clone_session, utc_now
from rxledger.schema import IN_PLACE, to_ddl
from rxledger.sources import files

# On rewrite, files below this size are compacted with their partition's new rows so that small files don't accumulate.
MIN_BYTES_IN_PLACE = 2**20
# Sorting needs about four times the shuffle size in memory. At Spark's default of 64 MiB, small executors spill.
SHUFFLE_BYTES_PER_SORT = 16 * 2**20


class RowCountMismatchError(RuntimeError):
    """Raised when a written table's row count differs from the input row count."""


def check_row_count(table_name: str, actual: int, expected: int) -> None:
    """Raise ``RowCountMismatchError`` if the actual and expected row counts differ."""
    if actual != expected:
        raise RowCountMismatchError(
            f"{table_name} holds {actual} rows, but was given {expected}."
        )


def _path_suffix(path: str, num_parts: int) -> str:
    return "/".join(path.split("/")[-num_parts:])


def _sql_literal(value: object) -> str:
    # Escape the brace to prevent Spark's ${...} variable substitution.
    return (
        "NULL"
        if value is None
        else "'" + re.sub(r"(['\\{])", r"\\\1", str(value)) + "'"
    )


@dataclass(frozen=True)
class PartitionedTable:
    """An external table ``database.table`` stored at ``root/folder``, with one folder per partition.

    Columns missing from a file are read as null. Concurrent writers are not supported. Files are sorted by the
    first column and hold at most ``rows_per_file`` rows, which limits the write amplification of a row update.
    """

    spark: SparkSession
    database: str
    table: str
    root: str
    folder: str
    columns: Mapping[str, str]
    partition_by: str
    format: str = "parquet"
    rows_per_file: int = 250_000

    @property
    def name(self) -> str:
        """The quoted, database-qualified table name for use in SQL."""
        return f"`{self.database}`.`{self.table}`"

    @property
    def path(self) -> str:
        """The table's storage location."""
        return f"{self.root}/{self.folder}"

    def read(self) -> DataFrame:
        """Read the table through the catalog. Filters on the partition column use partition pruning."""
        return self.spark.table(self.name).select(*self.columns)

    def read_with_files(self) -> DataFrame:
        """Read the table with each row's source file path in an extra ``file`` column."""
        return self.spark.table(self.name).select(
            *self.columns, F.col("_metadata.file_path").alias("file")
        )

    def read_files(self, file_paths: Collection[str]) -> DataFrame:
        """Read ``file_paths``, as returned by ``read_with_files``, without opening any other files."""
        return (
            self.read_with_files()
            .filter(F.col("file").isin(list(file_paths)))
            .drop("file")
        )

    def read_for_rewrite(self, file_paths: Collection[str]) -> DataFrame:
        """Read ``file_paths`` with one task per file, flagging rows as ``IN_PLACE`` unless their file is small.

        ``replace_files`` does not shuffle or sort flagged rows, so any step that moves a row should clear its flag.
        """
        overrides = {
            "spark.sql.files.openCostInBytes": self.spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            ),
            # With this setting, a write task sorts its rows only if it encounters a second partition.
            "spark.sql.maxConcurrentOutputFileWriters": "2",
        }
        table_df = clone_session(self.spark, overrides).table(self.name)
        is_large = F.col("_metadata.file_size") >= MIN_BYTES_IN_PLACE
        selected_df = table_df.filter(
            F.col("_metadata.file_path").isin(list(file_paths))
        )
        return selected_df.select(*self.columns, is_large.alias(IN_PLACE))

    def files_to_fill(self, file_paths: Collection[str]) -> list[str]:
        """Return the smallest file, if small, of each partition whose ``file_paths`` are all rewritten in place.

        Adding it to the rewrite compacts it with the new rows. Otherwise every micro-batch would add a small file.
        """
        columns = self.partition_by, "_metadata.file_path", "_metadata.file_size"
        size = F.col("file_size")
        is_selected = F.col("file_path").isin(list(file_paths))
        should_compact = (F.min(size) < MIN_BYTES_IN_PLACE) & (
            F.min(F.when(is_selected, size)) >= MIN_BYTES_IN_PLACE
        )
        files_by_partition = (
            self.spark.table(self.name)
            .select(*columns)
            .distinct()
            .groupBy(self.partition_by)
        )
        candidates_df = files_by_partition.agg(
            F.when(should_compact, F.min_by("file_path", size)).alias("file")
        )
        return [row.file for row in candidates_df.dropna(subset="file").collect()]

    def exists(self) -> bool:
        """Return whether a fully written table exists at ``path``."""
        return files.exists(self.spark, f"{self.path}/_written.json")

    def is_changing(self) -> bool:
        """Return whether a commit is in progress or was interrupted."""
        return bool(files.read_json(self.spark, self._intent_path))

    def open(self) -> DataFrame:
        """Register and read a table written by another application, which may not be in this catalog yet."""
        if self.is_changing():
            raise RuntimeError(
                f"A change to {self.path} is unfinished. If its job was stopped, run it again."
            )
        self.register()
        return self.read()

    def register(self) -> None:
        """Create the database and table if they don't exist, and sync partition metadata with storage."""
        if not self.exists():
            raise FileNotFoundError(
                f"There is no table at {self.path}, or the job that wrote it didn't finish."
            )
        location = files.qualify_path(self.spark, self.path)
        # Dropping a database deletes its folder, so use a location that contains no data.
        db_location = files.qualify_path(
            self.spark, f"{self.root}/catalog/{self.database}.db"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_sql_literal(db_location)}"
        )
        if self.spark.catalog.tableExists(self.name):
            self._check_location()
            existing_columns = self.spark.table(self.name).columns
            new_columns = {
                column: dtype
                for column, dtype in self.columns.items()
                if column not in existing_columns
            }
            if new_columns:
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl(new_columns)})"
                )
        else:
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.columns)}) USING {self.format} "
                f"PARTITIONED BY ({self.partition_by}) LOCATION {_sql_literal(location)}"
            )
        self.spark.sql(f"MSCK REPAIR TABLE {self.name} SYNC PARTITIONS")

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table, register it, and return the number of rows written."""
        with self.replacement(df) as row_count:
            return row_count

    @contextmanager
    def replacement(
        self, df: DataFrame, origin: Mapping | None = None
    ) -> Iterator[int]:
        """Stage ``df``, validate and yield its row count, then replace the table if the ``with`` block succeeds.

        The table is unchanged until then, or if any of these steps fails. ``origin`` is committed with the data.
        """
        self._finish_moves()
        if is_registered := self.spark.catalog.tableExists(self.name):
            self._check_location()
        with files.staging_folder(
            self.spark, f"{self._work_path}/staging"
        ) as staging_dir:
            staged_path = f"{staging_dir}/rows"
            row_count = self._write(df, staged_path)
            staged_df = (
                self.spark.read.schema(to_ddl(self.columns))
                .format(self.format)
                .load(staged_path)
            )
            check_row_count(
                f"The replacement of {self.name}", staged_df.count(), row_count
            )
            files.write_json(
                self.spark,
                f"{staged_path}/_written.json",
                {"written_at": utc_now(), **(origin or {})},
            )
            yield row_count
            if is_registered and self.exists():
                self._announce_partitions(staged_path)
            retired_dir = f"{self._work_path}/retired/{_path_suffix(staging_dir, 1)}"
            self._publish(
                [(self.path, retired_dir)] * files.exists(self.spark, self.path)
                + [(staged_path, self.path)]
            )

    def origin(self) -> dict:
        """Return the timestamp and ``origin`` metadata of the last overwrite, or an empty dict if there is no table."""
        return files.read_json(self.spark, f"{self.path}/_written.json") or {}

    def replace_files(self, file_paths: Collection[str], df: DataFrame) -> None:
        """Replace ``file_paths``, as returned by ``read_with_files``, with ``df``, which may read from this table."""
        with files.staging_folder(
            self.spark, f"{self._work_path}/staging"
        ) as staging_dir:
            self._write(df, f"{staging_dir}/rows")
            partitions = files.list_visible_files(self.spark, f"{staging_dir}/rows")
            new_files = [
                path
                for partition in partitions
                for path in files.list_visible_files(self.spark, partition)
            ]
            old_files = [unquote(_path_suffix(path, 2)) for path in file_paths]
            retired_dir = f"{self._work_path}/retired/{_path_suffix(staging_dir, 1)}"
            self._publish(
                [
                    (f"{self.path}/{relative_path}", f"{retired_dir}/{relative_path}")
                    for relative_path in old_files
                ]
                + [(path, f"{self.path}/{_path_suffix(path, 2)}") for path in new_files]
            )

    def recover(self) -> None:
        """Complete any interrupted commit and register the table."""
        self._finish_moves()
        self.register()

    @property
    def _work_path(self) -> str:
        return f"{self.root}/work/{self.folder}"

    @property
    def _intent_path(self) -> str:
        return f"{self._work_path}/intent.json"

    def _publish(self, moves: Sequence[tuple[str, str]]) -> None:
        files.write_json(self.spark, self._intent_path, moves)
        self.recover()

    def _finish_moves(self) -> None:
        if moves := files.read_json(self.spark, self._intent_path):
            for source, target in moves:
                files.move(self.spark, source, target)
            files.write_json(self.spark, self._intent_path, None)

    def _announce_partitions(self, staged_path: str) -> None:
        """Pre-register new partitions as empty folders so that they are visible immediately after the swap."""
        existing = {
            _path_suffix(path, 1)
            for path in files.list_visible_files(self.spark, self.path)
        }
        if (
            missing := {
                _path_suffix(path, 1)
                for path in files.list_visible_files(self.spark, staged_path)
            }
            - existing
        ):
            for partition in missing:
                files.write_bytes(
                    self.spark, f"{self.path}/{partition}/_announced", b""
                )
            self.register()

    def _lay_out(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort ``df`` for writing. Small partitions get one task, and large ones are split by size.

        Rows flagged as ``IN_PLACE`` are already partitioned and sorted, so they skip both steps.
        """
        if IN_PLACE in df.columns:
            in_place = F.col(IN_PLACE).eqNullSafe(True)
            return (
                df.filter(in_place)
                .select(*self.columns)
                .unionByName(self._lay_out(df.filter(~in_place).drop(IN_PLACE)))
            )
        rebalanced_df = df.select(*self.columns).hint("rebalance", self.partition_by)
        return rebalanced_df.sortWithinPartitions(
            self.partition_by, next(iter(self.columns))
        )

    def _write(self, df: DataFrame, path: str) -> int:
        observation = Observation()
        output_df = self._lay_out(
            limit_shuffle_partition_size(df, SHUFFLE_BYTES_PER_SORT)
        )
        writer = output_df.observe(
            observation, F.count("*").alias("rows")
        ).write.format(self.format)
        writer.partitionBy(self.partition_by).option(
            "maxRecordsPerFile", self.rows_per_file
        ).save(path)
        return observation.get["rows"]

    def _check_location(self) -> None:
        location = files.qualify_path(self.spark, self.path)
        details = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        if files.qualify_path(self.spark, details["Location"]) != location:
            raise ValueError(
                f"{self.name} is registered at {details['Location']}, not at {location}."
            )
