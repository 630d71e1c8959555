"""DuckDB SQL queries for the expected output of the streaming jobs after all input is processed."""

from rxledger.queries.cohorts_sql import VOLUME_AGGREGATES
from rxledger.queries.curation_sql import MERGE_CLAIM_REVISIONS
from rxledger.queries.inputs_sql import CLAIMS, HAS_COST, CURATED_DELIVERIES, DRUG_TYPE
from rxledger.queries.requests_sql import (
    SCORE_BATCH_ITEMS,
    SCORE_REQUESTS,
    VALIDATE_REQUESTS,
)

STREAM_SCORE_REQUESTS = SCORE_REQUESTS
STREAM_SCORE_BATCHES = (
    f"SELECT * EXCLUDE (total, succeeded, failed) FROM ({SCORE_BATCH_ITEMS})"
)
STREAM_MERGE_REVISIONS = MERGE_CLAIM_REVISIONS

STREAM_DRUG_SPEND = f"""
    SELECT generic_name, {DRUG_TYPE} AS drug_type, count(*) AS row_count, sum(total_claims) AS total_claims,
           sum(total_drug_cost::DECIMAL(28, 6))::DOUBLE AS total_spend,
           total_spend / sum(total_claims) AS avg_cost_per_claim,
           count(*) FILTER (total_drug_cost / total_claims > 100000) AS high_cost_rows
    FROM {CLAIMS} WHERE {HAS_COST} GROUP BY 1, 2"""

STREAM_REQUEST_OUTCOMES = f"""
    SELECT date_trunc('hour', make_timestamp(epoch_us(sent_at))) AS hour_start,
           coalesce(errors[1], 'accepted') AS outcome, count(*) AS request_count
    FROM ({VALIDATE_REQUESTS}) JOIN (SELECT DISTINCT request_id, sent_at FROM cost_requests) USING (request_id)
    GROUP BY 1, 2"""

STREAM_LOAD_DELIVERIES = f"""
    SELECT data_year, prescriber_state, file_id, count(*) AS row_count, {VOLUME_AGGREGATES}
    FROM {CURATED_DELIVERIES} WHERE age = 1 GROUP BY 1, 2, 3"""
