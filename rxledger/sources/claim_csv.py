"""Read and write claims CSV data, stored either in files or in a DataFrame column of raw lines.

Curation maps fields by position and ignores the header. Reports and training map them by header name
and recognize common null tokens. Neither infers a schema, and malformed lines still produce a row.

Files store one record per line, so they are splittable and an unbalanced quote cannot corrupt other records.
Line feeds within a record are therefore escaped on write and unescaped by the readers in this module.
"""

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rxledger.functions.generators import inline_struct
from rxledger.functions.numbers import parse_decimal
from rxledger.functions.text import is_blank
from rxledger.schema import RAW_COLUMNS, RAW_MEASURES

# Quotes inside a quoted field are escaped by doubling, and backslashes are literal. A line with more than
# maxColumns fields fails the read even in PERMISSIVE mode.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "maxColumns": "250000",
}

# Null tokens commonly written by spreadsheets, databases and pandas.
MISSING_TOKENS = (
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Columns used by reports and training.
ANALYSIS_COLUMNS = (
    "prscrbr_npi",
    "prscrbr_state_abrvtn",
    "prscrbr_type",
    "brnd_name",
    "gnrc_name",
    "tot_clms",
    "tot_drug_cst",
    "tot_benes",
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
LINE_FEED = "\n"
# A Unicode noncharacter, reserved for internal use. Followed by "n" it encodes a line feed; by "e", itself.
_ESCAPE = "\ufdd0"


def _escape_line_feeds(text: Column) -> Column:
    return F.replace(
        F.replace(text, F.lit(_ESCAPE), F.lit(f"{_ESCAPE}e")),
        F.lit(LINE_FEED),
        F.lit(f"{_ESCAPE}n"),
    )


def unescape_line_feeds(text: Column) -> Column:
    """Reverse the line feed escaping that ``write_lines`` applied to a line or field."""
    return F.replace(
        F.replace(text, F.lit(f"{_ESCAPE}n"), F.lit(LINE_FEED)),
        F.lit(f"{_ESCAPE}e"),
        F.lit(_ESCAPE),
    )


def row_index_in_partition() -> Column:
    """Return the zero-based row index within a partition (the lower 33 bits of ``monotonically_increasing_id``)."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def parse_header_names(header: str) -> list[str]:
    """Parse a header line into lowercase column names."""
    return [
        name.lower()
        for name in next(csv.reader([header.removeprefix(BYTE_ORDER_MARK)]), [])
    ]


def _string_schema(column_names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


def _parse_measures(df: DataFrame) -> DataFrame:
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: parse_decimal(F.col(name))
            for name in RAW_MEASURES
            if name in existing_columns
        }
    )


def _resolve_field_names(header: str) -> list[str]:
    """Return a name for each ``header`` field, using placeholders for duplicate and non-analysis columns."""
    header_names = parse_header_names(header) or [""]
    return [
        (
            name
            if name in ANALYSIS_COLUMNS and header_names.index(name) == position
            else f"unused_{position}"
        )
        for position, name in enumerate(header_names)
    ]


def _analysis_columns(
    field_names: Sequence[str], missing_tokens: Sequence[str]
) -> list[Column]:
    def parse_column(name: str) -> Column:
        field = F.col(name) if name in field_names else F.lit(None).cast("string")
        cleaned = F.when(~field.isin(*missing_tokens), field)
        return parse_decimal(cleaned) if name in RAW_MEASURES else cleaned

    return [parse_column(name).alias(name) for name in ANALYSIS_COLUMNS]


def _scan_fields(
    spark: SparkSession,
    path: str,
    names: Sequence[str],
    position: str | None,
    line_end: str | None,
    check_header: bool,
) -> DataFrame:
    """Read data lines into string columns, skipping lines that are empty or contain only spaces."""
    reader = spark.read.schema(_string_schema(names)).options(**CSV_OPTIONS)
    records_df = reader.csv(
        path, header=True, enforceSchema=not check_header, lineSep=line_end
    )
    # Spark's CSV reader also skips lines of only tabs or other control characters, so recover them with a text scan.
    # Their measures are null, so the optimizer prunes this scan from plans that require a claim count or cost.
    skipped_df = spark.read.text(path, lineSep=line_end)
    if position:
        part = (
            F.split_part("_metadata.file_name", F.lit("-"), F.lit(2))
            .try_cast("int")
            .alias("part")
        )
        sort_key = F.struct(
            part,
            F.col("_metadata.file_block_start").alias("split"),
            row_index_in_partition().alias("row"),
        )
        records_df = records_df.withColumn(position, sort_key)
        skipped_df = skipped_df.withColumn(position, sort_key)
    skipped_df = skipped_df.where(
        F.col("value").rlike(r"\A *+[\x00-\x20]++\z")
    ).withColumnRenamed("value", names[0])
    fields_df = records_df.unionByName(skipped_df, allowMissingColumns=True)
    return fields_df.withColumns(
        {name: unescape_line_feeds(F.col(name)) for name in names}
    )


def scan_typed_csv(
    spark: SparkSession,
    path: str,
    position: str | None = None,
    check_header: bool = False,
    line_end: str | None = LINE_FEED,
) -> DataFrame:
    """Read a CSV file or folder into the 22 claim columns, mapping fields by position.

    Empty fields, missing fields and measures that aren't finite decimals become null. Extra fields are
    dropped. If set, ``position`` is the name of an added sort key column that gives the original row order.
    With ``check_header``, a header mismatch fails the read. Pass ``line_end=None`` to accept any line ending.
    """
    return _parse_measures(
        _scan_fields(spark, path, RAW_COLUMNS, position, line_end, check_header)
    )


def scan_header_csv(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    line_end: str | None = LINE_FEED,
    position: str | None = None,
) -> DataFrame:
    """Read one delivery's CSV file or folder into the analysis columns, mapping fields by header name.

    Matching ignores case and column order. Columns missing from the header are null.
    """
    first_line = spark.read.text(path, lineSep=line_end).first()
    field_names = _resolve_field_names(first_line.value if first_line else "")
    fields_df = _scan_fields(
        spark, path, field_names, position, line_end, check_header=False
    )
    return fields_df.select(
        *_analysis_columns(field_names, missing_tokens),
        *([position] if position else []),
    )


def split_lines(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse ``line_text`` as CSV and append its fields as string columns with the given names."""
    return lines_df.select(
        "*",
        inline_struct(
            F.from_csv("line_text", _string_schema(field_names), CSV_OPTIONS)
        ),
    )


def parse_typed_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the ``line_text`` column like ``scan_typed_csv``, preserving other columns."""
    fields_df = split_lines(lines_df.where(~is_blank(F.col("line_text"))), RAW_COLUMNS)
    return _parse_measures(fields_df.drop("line_text"))


def parse_header_lines(
    lines_df: DataFrame, header: str, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Parse the ``line_text`` column like ``scan_header_csv``, preserving other columns."""
    field_names = _resolve_field_names(header)
    fields_df = split_lines(lines_df.where(~is_blank(F.col("line_text"))), field_names)
    return fields_df.select(
        *lines_df.drop("line_text").columns,
        *_analysis_columns(field_names, missing_tokens),
    )


def line_totals(text_column: str) -> list[Column]:
    """Return order-independent aggregates that fingerprint a set of lines: count, byte size and checksum."""
    return [
        F.count(text_column).alias("line_count"),
        F.coalesce(F.sum(F.octet_length(text_column) + 1), F.lit(0)).alias(
            "line_bytes"
        ),
        F.coalesce(F.sum(F.crc32(text_column).cast("decimal(28, 0)")), F.lit(0)).alias(
            "checksum"
        ),
    ]


def write_lines(
    lines_df: DataFrame, header: str, path: str, keep_order: bool = True
) -> dict:
    """Overwrite ``path`` with part files that each start with ``header``, writing one line per ``line_text``.

    With ``keep_order``, lines are sorted by ``line_id`` across part files; otherwise there is no shuffle.
    Returns the write metrics: ``line_totals``, ``last_line_id`` and ``record_count`` (non-blank lines).
    """
    # The null sentinel row sorts first and ensures a file with a header is written even for empty input.
    sentinel_df = lines_df.sparkSession.sql(
        "SELECT BIGINT(NULL) AS line_id, STRING(NULL) AS line_text"
    )
    output_df = sentinel_df.unionByName(lines_df.select("line_id", "line_text"))
    if keep_order:
        output_df = output_df.orderBy("line_id")
    observation = Observation()
    record_count = F.count_if(~is_blank(F.col("line_text"))).alias("record_count")
    # Use the text writer because the CSV writer would re-quote the lines and drop empty ones.
    (
        output_df.observe(
            observation,
            *line_totals("line_text"),
            record_count,
            F.max("line_id").alias("last_line_id"),
        )
        .select(
            F.when(row_index_in_partition() == 0, F.lit(header)).alias("header"),
            "line_text",
        )
        .select(F.explode(F.array("header", "line_text")).alias("value"))
        .where(F.col("value").isNotNull())
        .select(_escape_line_feeds(F.col("value")))
        .write.mode("overwrite")
        .text(path, lineSep=LINE_FEED)
    )
    return observation.get
