"""DuckDB SQL for the training set and its category codes. Queries that need a fitted model have no SQL equivalent."""

from rxledger.queries.inputs_sql import CLAIMS, HAS_COST, STRIPPED_DRUG_TYPE

_COSTED_FEATURES = f"""(
    SELECT row_id, coalesce(prescriber_state, 'Unknown') AS state,
           coalesce(prescriber_specialty, 'Unknown') AS specialty, {STRIPPED_DRUG_TYPE} AS drug_type,
           coalesce(generic_name, 'Unknown') AS drug_name, total_claims,
           coalesce(total_beneficiaries, 0) AS total_beneficiaries, total_drug_cost / total_claims AS cost_per_claim,
           quantile_cont(total_drug_cost / total_claims, 0.995) OVER () AS cutoff
    FROM {CLAIMS} WHERE {HAS_COST})"""

PREPARE_TRAINING_SET = (
    f"SELECT * EXCLUDE (cutoff) FROM {_COSTED_FEATURES} WHERE cost_per_claim <= cutoff"
)

TARGET_STATS = f"""
    SELECT count(*) AS costed_rows, min(cutoff) AS cutoff, count(kept) AS prepared_rows,
           min(kept) AS min_target, max(kept) AS max_target, avg(kept) AS mean_target
    FROM (SELECT cutoff, CASE WHEN cost_per_claim <= cutoff THEN cost_per_claim END AS kept FROM {_COSTED_FEATURES})"""

CATEGORY_CODES = f"""
    SELECT feature, category, (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER AS code,
           count(*) AS row_count
    FROM ({PREPARE_TRAINING_SET}) UNPIVOT (category FOR feature IN (state, specialty, drug_type, drug_name))
    GROUP BY 1, 2"""
