"""Column names and types of the input and output tables."""

from collections.abc import Mapping

# The 22 columns of a claims file, in file order, as (raw name, curated name, data type).
CLAIM_FIELDS = (
    ("prscrbr_npi", "prescriber_npi", "string"),
    ("prscrbr_last_org_name", "prescriber_last_name", "string"),
    ("prscrbr_first_name", "prescriber_first_name", "string"),
    ("prscrbr_city", "prescriber_city", "string"),
    ("prscrbr_state_abrvtn", "prescriber_state", "string"),
    ("prscrbr_state_fips", "state_fips", "string"),
    ("prscrbr_type", "prescriber_specialty", "string"),
    ("prscrbr_type_src", "specialty_source", "string"),
    ("brnd_name", "brand_name", "string"),
    ("gnrc_name", "generic_name", "string"),
    ("tot_clms", "total_claims", "double"),
    ("tot_30day_fills", "total_30day_fills", "double"),
    ("tot_day_suply", "total_day_supply", "double"),
    ("tot_drug_cst", "total_drug_cost", "double"),
    ("tot_benes", "total_beneficiaries", "double"),
    ("ge65_sprsn_flag", "senior_suppression_flag", "string"),
    ("ge65_tot_clms", "senior_total_claims", "double"),
    ("ge65_tot_30day_fills", "senior_30day_fills", "double"),
    ("ge65_tot_day_suply", "senior_day_supply", "double"),
    ("ge65_tot_drug_cst", "senior_drug_cost", "double"),
    ("ge65_tot_benes", "senior_beneficiaries", "double"),
    ("ge65_bene_sprsn_flag", "senior_bene_suppression_flag", "string"),
)

RAW_TYPES = {raw_name: dtype for raw_name, _, dtype in CLAIM_FIELDS}
RAW_COLUMNS = tuple(RAW_TYPES)
RAW_MEASURES = tuple(
    raw_name for raw_name, _, dtype in CLAIM_FIELDS if dtype == "double"
)
CLAIM_COLUMNS = tuple(name for _, name, _ in CLAIM_FIELDS)
MEASURES = tuple(name for _, name, dtype in CLAIM_FIELDS if dtype == "double")
CURATED_NAMES = dict(zip(RAW_COLUMNS, CLAIM_COLUMNS))

# Unique key of the curated table. A null generic_name is treated as a regular key value.
CLAIM_KEY = ("prescriber_npi", "generic_name")

CURATED_TYPES = {
    **{name: dtype for _, name, dtype in CLAIM_FIELDS},
    "cost_per_claim": "double",
    "cost_per_beneficiary": "double",
    "senior_claim_rate": "double",
    "drug_type": "string",
    "data_year": "int",
    "processed_at": "string",
    "job_version": "string",
    "job_platform": "string",
}

# Columns that revisions add to the curated schema, in the sort order used to pick the latest revision.
REVISION_TYPES = {"revised_at": "timestamp", "revision_id": "bigint"}

PROFILE_TYPES = {
    "prescriber_npi": "string",
    "prescriber_state": "string",
    "prescriber_specialty": "string",
    "total_spend": "double",
    "total_claims": "double",
    "avg_cost_per_claim": "double",
    "unique_drugs": "bigint",
    "brand_ratio": "double",
    "spend_per_drug": "double",
}

SEGMENT_TYPES = {
    **PROFILE_TYPES,
    "prescriber_last_name": "string",
    "prescriber_first_name": "string",
    "cluster": "int",
    "segment": "string",
}

# Flags rows that are still in the task that read their file, so they can be rewritten without a shuffle.
IN_PLACE = "_in_place"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())


INPUT_SCHEMAS = {
    "raw_claims": f"row_id bigint, {to_ddl(RAW_TYPES)}",
    "claim_files": "file_id bigint, data_year int, file_name string, delivered_at timestamp, header string",
    "claim_lines": "line_id bigint, file_id bigint, line_text string",
    "claim_revisions": f"revision_id bigint, revised_at timestamp, {to_ddl(RAW_TYPES)}",
    "cost_requests": "request_id bigint, sent_at timestamp, body string",
    "cost_request_batches": "batch_id bigint, sent_at timestamp, body string",
}
