"""DuckDB SQL for the spend reports. The export queries omit the output path."""

from rxledger.queries.inputs_sql import (
    CLAIMS,
    HAS_COST,
    CURATED,
    DELIVERIES,
    DRUG_TYPE,
    NAMED_RECORDS,
    STRIPPED_DRUG_TYPE,
    round_half_up,
    spend,
)

_TOTAL_COST = "sum(total_drug_cost::DECIMAL(28, 6))::DOUBLE"
_TOTALS = f"{round_half_up('sum(total_claims)', 0)} AS total_claims, {round_half_up(_TOTAL_COST, 2)} AS total_spend"
_WEIGHTED_AGGREGATES = f"{_TOTALS}, {round_half_up(f'{_TOTAL_COST} / nullif(sum(total_claims), 0)', 2)} AS avg_cost_per_claim"
_ROW_MEAN_AGGREGATES = f"{_TOTALS}, round_even(avg(total_drug_cost / total_claims) * 100, 0) / 100 AS avg_cost_per_claim"

_WEIGHTED_REPORTS = {
    "top_drugs_by_cost": f"""
        SELECT generic_name, {DRUG_TYPE} AS drug_type, count(DISTINCT prescriber_npi) AS prescriber_count,
               {_WEIGHTED_AGGREGATES}
        FROM claims WHERE {HAS_COST}
        GROUP BY 1, 2 ORDER BY total_spend DESC, 1 NULLS FIRST, 2 LIMIT 20""",
    "state_summary": f"""
        SELECT prescriber_state, count(DISTINCT prescriber_npi) AS unique_prescribers,
               count(DISTINCT generic_name) AS unique_drugs, {_TOTALS},
               {round_half_up(f"{_TOTAL_COST} / nullif(sum(total_beneficiaries), 0)", 2)} AS spend_per_patient
        FROM claims WHERE prescriber_state IS NOT NULL
        GROUP BY 1 ORDER BY total_spend DESC NULLS LAST""",
    "specialty_analysis": f"""
        SELECT prescriber_specialty, count(DISTINCT prescriber_npi) AS prescriber_count, {_WEIGHTED_AGGREGATES}
        FROM claims WHERE prescriber_specialty IS NOT NULL AND total_claims > 100
        GROUP BY 1 ORDER BY total_spend DESC NULLS LAST, 1 LIMIT 20""",
    "brand_vs_generic": f"""
        SELECT {DRUG_TYPE} AS drug_type, count(DISTINCT generic_name) AS unique_drugs, {_WEIGHTED_AGGREGATES}
        FROM claims GROUP BY 1 ORDER BY total_spend DESC NULLS LAST""",
    "high_cost_outliers": f"""
        SELECT generic_name, brand_name, prescriber_specialty, prescriber_state AS state, {_WEIGHTED_AGGREGATES}
        FROM claims WHERE total_drug_cost / nullif(total_claims, 0) > 100000
        GROUP BY 1, 2, 3, 4 ORDER BY avg_cost_per_claim DESC""",
}

_ROW_MEAN_REPORTS = {
    "top_drugs_by_cost": f"""
        SELECT generic_name AS gnrc_name, {STRIPPED_DRUG_TYPE} AS drug_type,
               count(DISTINCT prescriber_npi) AS prescriber_count, {_ROW_MEAN_AGGREGATES}
        FROM claims WHERE {HAS_COST} AND generic_name IS NOT NULL
        GROUP BY 1, 2 ORDER BY {_TOTAL_COST} DESC, 1, 2 LIMIT 20""",
    "state_summary": f"""
        SELECT prescriber_state AS state, count(DISTINCT prescriber_npi) AS unique_prescribers,
               count(DISTINCT generic_name) AS unique_drugs, {_TOTALS}
        FROM claims WHERE {HAS_COST} AND prescriber_state IS NOT NULL
        GROUP BY 1 ORDER BY total_spend DESC""",
    "specialty_analysis": f"""
        SELECT prescriber_specialty AS specialty, count(DISTINCT prescriber_npi) AS prescriber_count, {_ROW_MEAN_AGGREGATES}
        FROM claims WHERE {HAS_COST} AND total_claims > 100 AND prescriber_specialty IS NOT NULL
        GROUP BY 1 ORDER BY {_TOTAL_COST} DESC, 1 LIMIT 20""",
    "brand_vs_generic": f"""
        SELECT {STRIPPED_DRUG_TYPE} AS drug_type, count(DISTINCT generic_name) AS unique_drugs, {_ROW_MEAN_AGGREGATES}
        FROM claims WHERE {HAS_COST} GROUP BY 1 ORDER BY 1""",
    "high_cost_outliers": f"""
        SELECT generic_name AS gnrc_name, brand_name AS brnd_name, prescriber_specialty AS prscrbr_type,
               prescriber_state AS prscrbr_state_abrvtn, {_ROW_MEAN_AGGREGATES}
        FROM claims
        WHERE {HAS_COST} AND total_drug_cost / total_claims > 100000
          AND (generic_name || brand_name || prescriber_specialty || prescriber_state) IS NOT NULL
        GROUP BY 1, 2, 3, 4 ORDER BY avg_cost_per_claim DESC""",
}


def _build_export_summary_query(
    reports: dict[str, str], claims_sql: str, year: str
) -> str:
    summary_queries = (
        f"SELECT '{name}' AS report, {year} AS data_year, 'success' AS status, count(*) AS row_count, "
        f"{spend('total_spend')} AS reported_spend FROM ({report_sql})"
        for name, report_sql in reports.items()
    )
    return f"WITH claims AS {claims_sql} {' UNION ALL '.join(summary_queries)}"


_CLAIMS_CTE = f"WITH claims AS {CLAIMS}"

TOP_DRUGS_BY_COST = _CLAIMS_CTE + _WEIGHTED_REPORTS["top_drugs_by_cost"]
STATE_SUMMARY = _CLAIMS_CTE + _WEIGHTED_REPORTS["state_summary"]
SPECIALTY_ANALYSIS = _CLAIMS_CTE + _WEIGHTED_REPORTS["specialty_analysis"]
BRAND_VS_GENERIC = _CLAIMS_CTE + _WEIGHTED_REPORTS["brand_vs_generic"]
HIGH_COST_OUTLIERS = _CLAIMS_CTE + _WEIGHTED_REPORTS["high_cost_outliers"]

TOP_DRUGS_BY_COST_ROWMEAN = _CLAIMS_CTE + _ROW_MEAN_REPORTS["top_drugs_by_cost"]
STATE_SUMMARY_COSTED = _CLAIMS_CTE + _ROW_MEAN_REPORTS["state_summary"]
SPECIALTY_ANALYSIS_ROWMEAN = _CLAIMS_CTE + _ROW_MEAN_REPORTS["specialty_analysis"]
BRAND_VS_GENERIC_ROWMEAN = _CLAIMS_CTE + _ROW_MEAN_REPORTS["brand_vs_generic"]
HIGH_COST_OUTLIERS_ROWMEAN = _CLAIMS_CTE + _ROW_MEAN_REPORTS["high_cost_outliers"]

EXPORT_SPEND_REPORTS = _build_export_summary_query(_WEIGHTED_REPORTS, CLAIMS, "2023")
EXPORT_CURATED_REPORTS = _build_export_summary_query(_WEIGHTED_REPORTS, CURATED, "2023")

_CLAIMS_OF_YEAR = """(
    SELECT prscrbr_npi AS prescriber_npi, prscrbr_state_abrvtn AS prescriber_state,
           prscrbr_type AS prescriber_specialty, brnd_name AS brand_name, gnrc_name AS generic_name,
           tot_clms AS total_claims, tot_drug_cst AS total_drug_cost
    FROM records WHERE records.file_id = delivery.file_id)"""

EXPORT_YEARLY_REPORTS = f"""
    WITH records AS MATERIALIZED {NAMED_RECORDS}
    SELECT summary.*
    FROM {DELIVERIES} AS delivery,
         LATERAL ({_build_export_summary_query(_ROW_MEAN_REPORTS, _CLAIMS_OF_YEAR, "delivery.data_year")}) AS summary
    WHERE delivery.age = 1"""
