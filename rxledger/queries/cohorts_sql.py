"""DuckDB reference SQL for the profile, cohort and spend concentration queries."""

from rxledger.queries.inputs_sql import CURATED, exact_sum, spend

VOLUME_AGGREGATES = f"""
    count(DISTINCT prescriber_npi) AS prescriber_count, sum(total_claims) AS total_claims, {spend()} AS total_spend"""


def profiles(curated: str) -> str:
    """Build the SQL that computes prescriber profiles from the ``curated`` relation."""
    return f"""
    SELECT prescriber_npi, min(prescriber_state) AS prescriber_state,
           min(prescriber_specialty) FILTER (prescriber_specialty <> '') AS prescriber_specialty,
           {spend()} AS total_spend, sum(total_claims) AS total_claims,
           total_spend / sum(total_claims) AS avg_cost_per_claim,
           count(DISTINCT generic_name) AS unique_drugs,
           count(*) FILTER (brand_name <> '') / count(*) AS brand_ratio,
           total_spend / nullif(unique_drugs, 0) AS spend_per_drug
    FROM {curated} GROUP BY prescriber_npi"""


def _build_pareto_query(key: str) -> str:
    return f"""
    WITH totals AS (SELECT {key}, {exact_sum()} AS spend FROM {CURATED} WHERE {key} IS NOT NULL GROUP BY 1),
    ranked AS (
        SELECT *, row_number() OVER by_spend AS spend_rank, sum(spend) OVER by_spend AS running,
               sum(spend) OVER () AS total
        FROM totals WINDOW by_spend AS (ORDER BY spend DESC, {key})
    )
    SELECT {key}, spend::DOUBLE AS total_spend, spend_rank, running::DOUBLE AS cumulative_spend,
           CASE WHEN total > 0 THEN spend / total END AS spend_share,
           CASE WHEN total > 0 THEN running / total END AS cumulative_share,
           total > 0 AND running - spend < 0.8 * total AS in_core
    FROM ranked"""


PRESCRIBER_PROFILES = profiles(CURATED)
DRUG_SPEND_PARETO = _build_pareto_query("generic_name")
PRESCRIBER_SPEND_PARETO = _build_pareto_query("prescriber_npi")

SPECIALTY_COHORT = f"""
    SELECT prescriber_specialty, {VOLUME_AGGREGATES}, total_spend / prescriber_count AS spend_per_prescriber,
           count(DISTINCT generic_name) AS unique_drugs,
           coalesce(sum(total_claims) FILTER (brand_name <> ''), 0) / sum(total_claims) AS brand_claim_share
    FROM {CURATED} GROUP BY 1"""

STATE_COHORT = f"""
    WITH states AS (SELECT prescriber_state, {VOLUME_AGGREGATES} FROM {CURATED} WHERE prescriber_state IS NOT NULL GROUP BY 1)
    SELECT *, total_spend / nullif(sum(total_spend) OVER (), 0) AS spend_share,
           total_claims / prescriber_count AS claims_per_prescriber,
           total_claims > median(total_claims) OVER () AS high_volume,
           claims_per_prescriber < median(total_claims / prescriber_count) OVER () AS under_penetrated
    FROM states"""

WITHHELD_PATIENTS_BY_STATE = f"""
    WITH states AS (
        SELECT prescriber_state, count(*) AS row_count, count(*) - count(total_beneficiaries) AS withheld_rows,
               sum(total_beneficiaries) AS patients, {spend()} AS spend,
               {spend("if(total_beneficiaries IS NULL, total_drug_cost, 0)")} AS withheld
        FROM {CURATED} GROUP BY 1
    )
    SELECT prescriber_state, row_count, withheld_rows,
           CASE WHEN spend > 0 THEN withheld / spend END AS withheld_spend_share,
           CASE WHEN patients > 0 THEN spend / patients END AS spend_per_patient,
           CASE WHEN patients > 0 THEN (spend - withheld) / patients END AS disclosed_spend_per_patient
    FROM states"""

SPECIALTY_DRUG_MIX = f"""
    WITH mix AS (
        SELECT prescriber_specialty, generic_name, {VOLUME_AGGREGATES} FROM {CURATED}
        WHERE prescriber_specialty IS NOT NULL AND generic_name IS NOT NULL GROUP BY 1, 2
    )
    SELECT *, total_claims / sum(total_claims) OVER specialty AS claim_share,
           CASE WHEN sum(total_spend) OVER specialty > 0
                THEN total_spend / sum(total_spend) OVER specialty END AS spend_share,
           row_number() OVER (specialty ORDER BY total_spend DESC, generic_name) AS spend_rank
    FROM mix WINDOW specialty AS (PARTITION BY prescriber_specialty)"""

BRAND_PREMIUM_BY_DRUG = f"""
    WITH forms AS (
        SELECT generic_name, drug_type, sum(total_claims) AS claims, sum(total_drug_cost) / claims AS price
        FROM {CURATED} WHERE total_drug_cost IS NOT NULL GROUP BY 1, 2
    )
    SELECT generic_name, brand.claims AS brand_claims, plain.claims AS generic_claims,
           brand.price AS brand_cost_per_claim, plain.price AS generic_cost_per_claim,
           brand.claims * (brand.price - plain.price) AS brand_premium
    FROM forms AS brand JOIN forms AS plain USING (generic_name)
    WHERE brand.drug_type = 'brand' AND plain.drug_type = 'generic'"""

_DRUG_SHARES = f"""(
    SELECT *, row_number() OVER (drug ORDER BY spend DESC, prescriber_npi) AS spend_rank,
           CASE WHEN sum(spend) OVER drug > 0 THEN spend / sum(spend) OVER drug END AS share
    FROM (SELECT *, coalesce(total_drug_cost, 0)::DECIMAL(28, 2) AS spend FROM {CURATED})
    WHERE generic_name IS NOT NULL WINDOW drug AS (PARTITION BY generic_name))"""

DRUG_PRESCRIBER_CONCENTRATION = f"""
    SELECT generic_name, count(DISTINCT prescriber_npi) AS prescriber_count, {spend()} AS total_spend,
           arg_min(prescriber_npi, spend_rank) AS top_prescriber_npi, max(share) AS top_share,
           sum(share * share) AS concentration_index
    FROM {_DRUG_SHARES} GROUP BY 1"""

TOP_PRESCRIBERS_BY_DRUG = f"""
    SELECT generic_name, spend_rank, prescriber_npi, prescriber_state, prescriber_specialty, total_claims,
           spend::DOUBLE AS total_spend, share AS spend_share
    FROM {_DRUG_SHARES} WHERE spend_rank <= 10"""

TOP_PRESCRIBER_SHARE = f"""
    WITH prescribers AS (SELECT {exact_sum()} AS spend FROM {CURATED} GROUP BY prescriber_npi),
    marked AS (
        SELECT spend, row_number() OVER (ORDER BY spend DESC) <= (count(*) OVER () + 4) // 5 AS is_top
        FROM prescribers
    )
    SELECT count(*) AS prescriber_count, count(*) FILTER (is_top) AS top_count,
           {spend("if(is_top, spend, 0)")} AS top_spend, (min(spend) FILTER (is_top))::DOUBLE AS threshold_spend,
           {spend("spend")} AS total_spend, CASE WHEN total_spend > 0 THEN top_spend / total_spend END AS spend_share
    FROM marked"""

STATE_SPEND_CONCENTRATION = f"""
    WITH prescribers AS (
        SELECT prescriber_state, prescriber_npi, {exact_sum()} AS spend
        FROM {CURATED} WHERE prescriber_state IS NOT NULL GROUP BY 1, 2
    ),
    ranked AS (
        SELECT prescriber_state, row_number() OVER by_spend AS place, sum(spend) OVER by_spend AS running,
               count(*) OVER state AS size, sum(spend) OVER state AS total
        FROM prescribers
        WINDOW state AS (PARTITION BY prescriber_state),
               by_spend AS (PARTITION BY prescriber_state ORDER BY spend DESC, prescriber_npi)
    )
    SELECT prescriber_state, size AS prescriber_count, total::DOUBLE AS total_spend,
           min(place) FILTER (total > 0 AND running >= 0.8 * total) AS prescribers_to_80pct,
           max(running / total) FILTER (total > 0 AND place = (size + 4) // 5) AS top_20pct_share
    FROM ranked GROUP BY prescriber_state, size, total"""
