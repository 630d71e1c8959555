"""DuckDB SQL for the file delivery queries. Path, run time and platform columns are omitted."""

from rxledger.queries.cohorts_sql import VOLUME_AGGREGATES
from rxledger.queries.inputs_sql import (
    CURATED_DELIVERIES,
    CURATED_YEARS,
    DELIVERIES,
    NAMED_RECORDS,
    RECORDS,
    TYPED_RECORDS,
    number,
    spend,
)
from rxledger.schema import CLAIM_COLUMNS, RAW_COLUMNS, RAW_MEASURES

SCAN_TYPED_CSV = f"SELECT * EXCLUDE (line_id, file_year, age) FROM {TYPED_RECORDS}"
SCAN_HEADER_CSV = f"SELECT * EXCLUDE (file_year, age) FROM {NAMED_RECORDS}"
CURATE_CLAIM_FILES = f"SELECT * FROM {CURATED_YEARS}"

_MEASURE_FIELDS = [f"fields[{RAW_COLUMNS.index(name) + 1}]" for name in RAW_MEASURES]
_HAS_BAD_NUMBER = " OR ".join(
    f"({field} <> '' AND {number(field)} IS NULL)" for field in _MEASURE_FIELDS
)

CHECK_CLAIM_FILES = f"""
    SELECT file_id, data_year, lower(header) = '{",".join(RAW_COLUMNS)}' AS header_ok,
           count(line_id) AS line_count, count(line_id) - count(fields) AS blank_lines,
           count(*) FILTER (len(fields) < 22) AS short_lines, count(*) FILTER (len(fields) > 22) AS long_lines,
           count(*) FILTER ({_HAS_BAD_NUMBER}) AS bad_number_lines,
           count(fields) - count(DISTINCT line_text) FILTER (fields IS NOT NULL) AS repeated_lines
    FROM claim_files
    LEFT JOIN claim_lines USING (file_id)
    LEFT JOIN (SELECT line_id, fields FROM {RECORDS}) USING (line_id)
    GROUP BY 1, 2, 3"""

_SIZE_BYTES = "(coalesce(sum(strlen(line_text) + 1), 0) + strlen(header) + 1)::BIGINT"

LAND_CLAIM_FILES = f"""
    SELECT data_year, file_id, file_name AS source_file, count(line_id) AS line_count, {_SIZE_BYTES} AS size_bytes,
           round_even(size_bytes * 100 / 1048576, 0) / 100 AS file_size_mb, false AS is_sample
    FROM {DELIVERIES} LEFT JOIN claim_lines USING (file_id)
    WHERE age = 1 GROUP BY data_year, file_id, file_name, header"""

LAND_CLAIM_SAMPLE = f"""
    WITH sampled AS (
        SELECT * FROM claim_lines WHERE trim(line_text, ' ') <> ''
        QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_id) <= 500000
    )
    SELECT data_year, file_id, count(line_id) AS line_count, max(line_id) AS last_line_id,
           {_SIZE_BYTES} AS size_bytes, true AS is_sample
    FROM {DELIVERIES} LEFT JOIN sampled USING (file_id)
    WHERE age = 1 GROUP BY data_year, file_id, header"""

VERIFY_LANDING = f"""
    WITH copies AS (SELECT file_id, line_text, count(*) AS copies FROM claim_lines GROUP BY 1, 2),
    sizes AS (
        SELECT file_id, data_year, age, count(line_id) AS lines,
               coalesce(sum(strlen(line_text) + 1), 0)::BIGINT AS bytes
        FROM {DELIVERIES} LEFT JOIN claim_lines USING (file_id) GROUP BY 1, 2, 3
    ),
    compared AS (
        SELECT source.file_id, data_year, source.lines AS source_lines, landed.lines AS landed_lines,
               source.bytes AS source_bytes, landed.bytes AS landed_bytes,
               (SELECT coalesce(sum(least(one.copies, other.copies)), 0)::BIGINT
                FROM copies AS one JOIN copies AS other USING (line_text)
                WHERE one.file_id = source.file_id AND other.file_id = landed.file_id) AS shared
        FROM sizes AS source JOIN sizes AS landed USING (data_year) WHERE landed.age = 1
    )
    SELECT * EXCLUDE (shared), source_lines - shared AS missing_lines, landed_lines - shared AS extra_lines,
           missing_lines = 0 AND extra_lines = 0 AS matches
    FROM compared"""

RUN_YEARLY_LOAD = f"""
    WITH inputs AS (SELECT file_id, count(*) AS records FROM {RECORDS} GROUP BY 1),
    outputs AS (SELECT data_year, count(*) AS kept, {spend()} AS spend FROM {CURATED_YEARS} GROUP BY 1)
    SELECT data_year, file_id, 'success' AS status, coalesce(records, 0) AS input_rows,
           coalesce(kept, 0) AS clean_rows, input_rows - clean_rows AS removed_rows, clean_rows AS output_rows,
           coalesce(spend, 0) AS total_spend
    FROM {DELIVERIES} LEFT JOIN inputs USING (file_id) LEFT JOIN outputs USING (data_year) WHERE age = 1"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN older.{c} IS DISTINCT FROM newer.{c} THEN '{c}' END"
    for c in CLAIM_COLUMNS
)

REDELIVERY_CHANGES = f"""
    WITH versions AS MATERIALIZED (
        SELECT * FROM {CURATED_DELIVERIES} WHERE data_year IN (SELECT data_year FROM {DELIVERIES} WHERE age = 2)
    )
    SELECT coalesce(newer.data_year, older.data_year) AS data_year,
           coalesce(newer.prescriber_npi, older.prescriber_npi) AS prescriber_npi,
           coalesce(newer.generic_name, older.generic_name) AS generic_name,
           CASE WHEN older.age IS NULL THEN 'added' WHEN newer.age IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           if(change_type = 'changed', [name FOR name IN [{_CHANGED_COLUMNS}] IF name IS NOT NULL], []) AS changed_columns,
           older.total_claims AS old_claims, newer.total_claims AS new_claims,
           older.total_drug_cost AS old_cost, newer.total_drug_cost AS new_cost
    FROM (SELECT * FROM versions WHERE age = 2) AS older
    FULL JOIN (SELECT * FROM versions WHERE age = 1) AS newer
      ON newer.data_year = older.data_year AND newer.prescriber_npi = older.prescriber_npi
     AND newer.generic_name IS NOT DISTINCT FROM older.generic_name
    WHERE change_type <> 'changed' OR coalesce({_CHANGED_COLUMNS}) IS NOT NULL"""

YEARLY_DRUG_TREND = f"""
    WITH drugs AS MATERIALIZED (
        SELECT data_year, generic_name, {VOLUME_AGGREGATES} FROM {CURATED_YEARS} WHERE generic_name IS NOT NULL GROUP BY 1, 2
    )
    SELECT drugs.*, drugs.total_spend / drugs.total_claims AS avg_cost_per_claim,
           row_number() OVER (
               PARTITION BY drugs.data_year ORDER BY drugs.total_spend DESC, drugs.generic_name
           ) AS spend_rank,
           earlier.total_spend AS previous_spend,
           CASE WHEN previous_spend > 0 THEN drugs.total_spend / previous_spend - 1 END AS spend_growth
    FROM drugs
    LEFT JOIN drugs AS earlier
      ON earlier.generic_name = drugs.generic_name AND earlier.data_year = drugs.data_year - 1"""

RELOAD_KEEP_LAST_GOOD = f"""
    SELECT file_id, data_year, status,
           lag(served.rows) OVER history AS previous_rows, lag(served.spend) OVER history AS previous_spend,
           served.id AS served_file_id, served.rows AS served_rows, served.spend AS served_spend
    FROM (
        SELECT *, if(header_ok, 'published', 'failed') AS status,
               last_value(
                   CASE WHEN header_ok THEN {{id: file_id, rows: coalesce(n, 0), spend: coalesce(spend, 0)}} END
                   IGNORE NULLS
               ) OVER (PARTITION BY data_year ORDER BY delivered_at, file_id) AS served
        FROM (SELECT *, lower(header) = '{",".join(RAW_COLUMNS)}' AS header_ok FROM claim_files)
        LEFT JOIN (SELECT file_id, count(*) AS n, {spend()} AS spend FROM {CURATED_DELIVERIES} GROUP BY 1)
        USING (file_id)
    )
    WINDOW history AS (PARTITION BY data_year ORDER BY delivered_at, file_id)"""

_CELLS = ", ".join(
    (
        f"{{column_name: '{name}', text: NULL::VARCHAR, number: if(isnan({name}), NULL, {name})}}"
        if name in RAW_MEASURES
        else f"{{column_name: '{name}', text: {name}, number: NULL::DOUBLE}}"
    )
    for name in RAW_COLUMNS
)

PROFILE_CLAIM_COLUMNS = f"""
    WITH cells AS (
        SELECT *, count(*) OVER (PARTITION BY file_id, column_name, text, number) AS copies,
               text IS NULL AND number IS NULL AS is_null
        FROM (
            SELECT file_id, unnest([{_CELLS}], recursive := true)
            FROM (FROM {TYPED_RECORDS} UNION ALL BY NAME FROM raw_claims)
        )
    )
    SELECT source.file_id, names.column_name, count(is_null) AS row_count, count(*) FILTER (is_null) AS null_count,
           count(DISTINCT text) + count(DISTINCT number) AS distinct_count,
           coalesce(max(copies) FILTER (NOT is_null), 0) AS top_count,
           if(names.column_name IN {RAW_MEASURES}, NULL, count(*) FILTER (trim(text, ' ') = '')) AS blank_count,
           if(names.column_name IN {RAW_MEASURES}, count(*) FILTER (number < 0), NULL) AS negative_count,
           min(number) AS min_value, max(number) AS max_value,
           favg(number) AS mean_value, median(number) AS median_value
    FROM (SELECT file_id FROM claim_files UNION ALL SELECT NULL) AS source
    CROSS JOIN (SELECT unnest({list(RAW_COLUMNS)}) AS column_name) AS names
    LEFT JOIN cells ON cells.file_id IS NOT DISTINCT FROM source.file_id AND cells.column_name = names.column_name
    GROUP BY 1, 2"""
