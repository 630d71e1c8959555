"""DuckDB SQL for curation, audits and revisions. Path, run time and platform columns are omitted."""

from rxledger.queries.cohorts_sql import VOLUME_AGGREGATES, profiles
from rxledger.queries.inputs_sql import (
    CLAIMS,
    CURATED,
    IS_VALID_CLAIM,
    curated,
    round_half_up,
    spend,
)

CURATE_CLAIMS = f"SELECT * FROM {CURATED}"

CURATE_TRIAL_RUN = f"""
    SELECT 'success' AS status, count(*) AS input_rows, max(row_id) AS last_row_id,
           count(DISTINCT (prescriber_npi, trim(generic_name, ' '))) FILTER ({IS_VALID_CLAIM}) AS clean_rows,
           input_rows - clean_rows AS removed_rows, clean_rows AS output_rows
    FROM (SELECT * FROM {CLAIMS} ORDER BY row_id LIMIT 500000)"""

_ROW_OUTCOMES = f"""(
    SELECT *, min(row_id) OVER same_key AS first_row,
           first(coalesce(trim(brand_name, ' '), '')) OVER same_key AS first_brand,
           CASE WHEN prescriber_npi IS NULL THEN 'missing_npi'
                WHEN total_claims IS NULL OR total_claims <= 0 THEN 'no_claims'
                WHEN row_id > first_row THEN 'duplicate'
                ELSE 'kept' END AS fate
    FROM {CLAIMS}
    WINDOW same_key AS (PARTITION BY {IS_VALID_CLAIM}, prescriber_npi, trim(generic_name, ' ') ORDER BY row_id))"""

QUARANTINE_CLAIMS = f"""
    SELECT row_id, fate AS reason, CASE WHEN fate = 'duplicate' THEN first_row END AS kept_row_id,
           prescriber_npi AS prscrbr_npi, generic_name AS gnrc_name, brand_name AS brnd_name,
           total_claims AS tot_clms, total_drug_cost AS tot_drug_cst
    FROM {_ROW_OUTCOMES} WHERE fate <> 'kept'"""

RECONCILE_COUNTS = f"""
    SELECT nullif(upper(trim(prescriber_state, ' ')), '') AS prescriber_state, count(*) AS input_rows,
           count(*) FILTER (fate IN ('missing_npi', 'no_claims')) AS invalid_rows,
           count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
           count(*) FILTER (fate = 'kept') AS clean_rows, clean_rows AS output_rows, 'success' AS status
    FROM {_ROW_OUTCOMES} GROUP BY 1"""

DEDUPE_SPEND_LOSS = f"""
    SELECT trim(generic_name, ' ') AS generic_name, count(*) FILTER (fate = 'kept') AS kept_rows,
           count(*) FILTER (fate = 'duplicate') AS dropped_rows, count(*) FILTER (other) AS other_brand_rows,
           {spend("if(fate = 'kept', total_drug_cost, 0)")} AS kept_spend,
           {spend("if(fate = 'duplicate', total_drug_cost, 0)")} AS dropped_spend,
           {spend("if(other, total_drug_cost, 0)")} AS other_brand_spend
    FROM (SELECT *, coalesce(trim(brand_name, ' '), '') <> first_brand AS other FROM {_ROW_OUTCOMES} WHERE {IS_VALID_CLAIM})
    GROUP BY 1 HAVING dropped_rows > 0"""

READ_CURATED_STATE = f"""
    SELECT prescriber_state, prescriber_city, count(*) AS row_count, {VOLUME_AGGREGATES}
    FROM {CURATED} WHERE prescriber_state = 'EX' GROUP BY 1, 2"""

SENIOR_CLAIM_RATES = f"""
    SELECT prescriber_npi, generic_name, senior_suppression_flag, senior_claim_rate,
           CASE WHEN senior_suppression_flag IS DISTINCT FROM 'suppressed'
                THEN {round_half_up("senior_total_claims / total_claims", 4)} END AS corrected_rate
    FROM {CURATED}"""

_ALL_VERSIONS = (
    "(SELECT * FROM raw_claims UNION ALL BY NAME SELECT * FROM claim_revisions)"
)
_NEWEST_FIRST = "revised_at DESC NULLS LAST, revision_id DESC, row_id"

MERGE_CLAIM_REVISIONS = f"""
    SELECT * EXCLUDE (row_id, revised_at, revision_id), revision_id
    FROM {curated(_ALL_VERSIONS, "row_id, revised_at, revision_id", "2023", _NEWEST_FIRST)}"""

REFRESH_PRESCRIBER_PROFILES = f"""
    WITH merged AS ({MERGE_CLAIM_REVISIONS})
    SELECT fresh.*,
           CASE WHEN stale.prescriber_npi IS NULL THEN 'inserted'
                WHEN fresh.prescriber_npi IN (SELECT prescriber_npi FROM merged WHERE revision_id IS NOT NULL)
                THEN 'updated' ELSE 'unchanged' END AS refresh_status,
           stale.total_spend AS previous_spend
    FROM ({profiles("merged")}) AS fresh
    LEFT JOIN ({profiles(CURATED)}) AS stale ON stale.prescriber_npi = fresh.prescriber_npi"""

REVISION_IMPACT = f"""
    WITH versions AS (
        SELECT prescriber_state, total_drug_cost AS cost, NULL AS revision_id, false AS merged FROM {CURATED}
        UNION ALL
        SELECT prescriber_state, total_drug_cost, revision_id, true FROM ({MERGE_CLAIM_REVISIONS})
    )
    SELECT prescriber_state, count(*) FILTER (NOT merged) AS rows_before,
           rows_before - count(*) FILTER (merged AND revision_id IS NULL) AS replaced_rows,
           count(revision_id) AS incoming_rows, count(*) FILTER (merged) AS rows_after,
           {spend("if(merged, 0, cost)")} AS spend_before, {spend("if(merged, cost, 0)")} AS spend_after,
           {spend("if(merged, cost, -cost)")} AS spend_change
    FROM versions GROUP BY 1"""
