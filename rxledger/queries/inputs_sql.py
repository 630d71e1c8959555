"""Shared SQL fragments for the DuckDB queries, which read the input tables through views of the same names."""

from rxledger.schema import CLAIM_FIELDS
from rxledger.sources.claim_csv import ANALYSIS_COLUMNS, MISSING_TOKENS

WHITE_SPACE = r"\t-\r\x{85}\pZ"
HAS_COST = "total_claims > 0 AND total_drug_cost IS NOT NULL"
IS_VALID_CLAIM = "prescriber_npi IS NOT NULL AND total_claims > 0"
DRUG_TYPE = "CASE WHEN brand_name <> '' THEN 'brand' ELSE 'generic' END"
STRIPPED_DRUG_TYPE = f"CASE WHEN regexp_matches(brand_name, '[^{WHITE_SPACE}]') THEN 'brand' ELSE 'generic' END"


def exact_sum(amount: str = "total_drug_cost") -> str:
    """Return SQL that sums a monetary amount as a decimal rounded to cents, or 0 if there are no values."""
    return f"round(coalesce(sum(({amount})::DECIMAL(28, 6)), 0), 2)"


def spend(amount: str = "total_drug_cost") -> str:
    """Return SQL that casts ``exact_sum`` to a double."""
    return f"{exact_sum(amount)}::DOUBLE"


def round_half_up(expr: str, scale: int) -> str:
    """Return SQL that rounds a double half up, using its shortest decimal representation."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {scale})::DOUBLE"


def number(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, yielding null if it is malformed or not finite."""
    is_numeric = (
        rf"regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
    )
    value = f"try_cast(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END"


def select_renamed(source: str, extra_columns: str) -> str:
    """Return SQL that selects ``extra_columns`` and the claim columns under their curated names, with NaN as null."""
    columns = ", ".join(
        (
            f"if(isnan({raw_name}), NULL, {raw_name}) AS {name}"
            if dtype == "double"
            else f"{raw_name} AS {name}"
        )
        for raw_name, name, dtype in CLAIM_FIELDS
    )
    return f"(SELECT {extra_columns}, {columns} FROM {source})"


def curated(
    source: str, extra_columns: str, year: str, order_by: str, partition_by: str = "0"
) -> str:
    """Return SQL that curates ``source``, keeping ``extra_columns`` and omitting the run timestamp and platform."""
    return f"""(
    SELECT *,
           {round_half_up("total_drug_cost / total_claims", 2)} AS cost_per_claim,
           CASE WHEN total_beneficiaries > 0
                THEN {round_half_up("total_drug_cost / total_beneficiaries", 2)} END AS cost_per_beneficiary,
           CASE WHEN senior_suppression_flag <> 'suppressed'
                THEN {round_half_up("senior_total_claims / total_claims", 4)} END AS senior_claim_rate,
           {DRUG_TYPE} AS drug_type, {year} AS data_year, '2.0.0' AS job_version
    FROM (
        SELECT * REPLACE (
            nullif(upper(trim(prescriber_state, ' ')), '') AS prescriber_state,
            array_to_string(
                [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(prescriber_city, ' ')), ' ')],
                ' '
            ) AS prescriber_city,
            trim(prescriber_specialty, ' ') AS prescriber_specialty,
            trim(generic_name, ' ') AS generic_name,
            trim(brand_name, ' ') AS brand_name,
            if(senior_suppression_flag = '*', 'suppressed', senior_suppression_flag) AS senior_suppression_flag
        )
        FROM {select_renamed(source, extra_columns)} WHERE {IS_VALID_CLAIM}
    )
    QUALIFY row_number() OVER (PARTITION BY {partition_by}, prescriber_npi, generic_name ORDER BY {order_by}) = 1)"""


def split_csv_fields(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted fields."""
    raw_fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    return f"""[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) FOR field IN {raw_fields}]"""


def _field_by_position(position: int, name: str, dtype: str) -> str:
    field = f"nullif(fields[{position}], '')"
    return f"{number(field) if dtype == 'double' else field} AS {name}"


def _field_by_name(name: str) -> str:
    field = f"fields[list_position(names, '{name}')]"
    field_or_null = f"CASE WHEN {field} NOT IN {('', *MISSING_TOKENS)} THEN {field} END"
    return f"{number(field) if name.startswith('tot_') else field_or_null} AS {name}"


CLAIMS = select_renamed("raw_claims", "row_id")
CURATED = f"(SELECT * EXCLUDE (row_id) FROM {curated('raw_claims', 'row_id', '2023', 'row_id')})"

DELIVERIES = """(
    SELECT *, row_number() OVER (PARTITION BY data_year ORDER BY delivered_at DESC, file_id DESC) AS age
    FROM claim_files)"""

RECORDS = f"""(
    SELECT line_id, file_id, data_year AS file_year, age, line_text,
           {split_csv_fields("line_text")} AS fields, {split_csv_fields("lower(header)")} AS names
    FROM claim_lines JOIN {DELIVERIES} USING (file_id) WHERE trim(line_text, ' ') <> '')"""

TYPED_RECORDS = f"""(
    SELECT line_id, file_id, file_year, age,
           {", ".join(_field_by_position(pos, raw_name, dtype) for pos, (raw_name, _, dtype) in enumerate(CLAIM_FIELDS, 1))}
    FROM {RECORDS})"""

NAMED_RECORDS = f"(SELECT file_id, file_year, age, {', '.join(map(_field_by_name, ANALYSIS_COLUMNS))} FROM {RECORDS})"

CURATED_DELIVERIES = curated(
    TYPED_RECORDS, "line_id, file_id, file_year, age", "file_year", "line_id", "file_id"
)
CURATED_YEARS = f"(SELECT * EXCLUDE (line_id, file_id, file_year, age) FROM {CURATED_DELIVERIES} WHERE age = 1)"
