"""Curate raw claims into one row per prescriber and drug, with standardized text and derived measures."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.claims import (
    SUPPRESSED,
    cost_per_beneficiary,
    cost_per_claim,
    drug_type,
    senior_claim_rate,
)
from rxledger.functions.numbers import (
    exceeds,
    is_known,
    nan_to_null,
    parse_decimal,
    round_half_up,
)
from rxledger.operators.keys import first_per_key, prefilter_duplicates
from rxledger.runtime import utc_now
from rxledger.schema import CLAIM_KEY, CURATED_NAMES, CURATED_TYPES, MEASURES

JOB_VERSION = "2.0.0"
JOB_PLATFORM = "apache-spark"


def coerce_numeric(df: DataFrame, columns: Iterable[str] = MEASURES) -> DataFrame:
    """Cast the ``columns`` present in ``df`` to double. NaN and non-numeric strings become null."""
    target_cols = {name.lower() for name in columns}
    return df.withColumns(
        {
            name: (
                parse_decimal(F.col(name))
                if dtype == "string"
                else nan_to_null(F.col(name).cast("double"))
            )
            for name, dtype in df.dtypes
            if name.lower() in target_cols
        }
    )


def rename_columns(raw: DataFrame) -> DataFrame:
    """Rename raw claims columns to the curated names expected by operators that take ``claims``."""
    return raw.withColumnsRenamed(CURATED_NAMES)


def standardize_text(claims: DataFrame) -> DataFrame:
    """Trim spaces from the grouping columns, upper-case the state and capitalize the city."""
    return claims.withColumns(
        {
            # State is a partition column and empty partition values are read back as null, so convert them up front.
            "prescriber_state": F.upper(
                F.nullif(F.trim("prescriber_state"), F.lit(""))
            ),
            "prescriber_city": F.initcap(F.trim("prescriber_city")),
            **{
                name: F.trim(name)
                for name in ("prescriber_specialty", "generic_name", "brand_name")
            },
        }
    )


def decode_suppression(claims: DataFrame) -> DataFrame:
    """Replace the asterisk that marks suppressed values for senior patients with the ``SUPPRESSED`` label."""
    return claims.replace("*", SUPPRESSED, subset="senior_suppression_flag")


def claim_rejection_reason() -> Column:
    """Return the reason ``filter_valid_claims`` drops a row ('missing_npi' or 'no_claims'), or null if it is valid."""
    has_claims = F.coalesce(exceeds(F.col("total_claims"), 0), F.lit(False))
    return F.when(F.col("prescriber_npi").isNull(), "missing_npi").when(
        ~has_claims, "no_claims"
    )


def filter_valid_claims(claims: DataFrame) -> DataFrame:
    """Keep rows with a prescriber NPI and a positive claim count. The cost may be missing."""
    return claims.filter(
        F.col("prescriber_npi").isNotNull() & exceeds(F.col("total_claims"), 0)
    )


def filter_costed_claims(claims: DataFrame) -> DataFrame:
    """Keep rows with a positive claim count and a known cost. The prescriber NPI may be missing."""
    return claims.filter(
        exceeds(F.col("total_claims"), 0) & is_known(F.col("total_drug_cost"))
    )


def clean_claims(raw: DataFrame) -> DataFrame:
    """Return the valid rows with standardized text and NaN converted to null. Does not deduplicate."""
    return decode_suppression(
        standardize_text(coerce_numeric(filter_valid_claims(rename_columns(raw))))
    )


def dedupe_claims(
    claims: DataFrame,
    position: str = "row_id",
    within: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Deduplicate by prescriber and drug, keeping the earliest row. Later rows are dropped even if the brand differs.

    With ``reread``, the claims are scanned three times, and only candidate duplicates are shuffled.
    """
    keys = [*CLAIM_KEY, *within]
    if not reread:
        return first_per_key(claims, keys, position)
    candidate_duplicates, unique_rows = prefilter_duplicates(claims, keys)
    return unique_rows.unionByName(first_per_key(candidate_duplicates, keys, position))


def add_measures(claims: DataFrame) -> DataFrame:
    """Add cost per claim and per patient, the senior claim rate and the drug type."""
    return claims.withColumns(
        {
            "cost_per_claim": round_half_up(cost_per_claim(), 2),
            "cost_per_beneficiary": round_half_up(cost_per_beneficiary(), 2),
            "senior_claim_rate": senior_claim_rate(),
            "drug_type": drug_type(),
        }
    )


def add_lineage(
    claims: DataFrame, year: int | Column, processed_at: str | None = None
) -> DataFrame:
    """Add lineage columns: data year, processing timestamp, job version and job platform."""
    return claims.withColumns(
        {
            "data_year": F.lit(year),
            "processed_at": F.lit(processed_at or utc_now()),
            "job_version": F.lit(JOB_VERSION),
            "job_platform": F.lit(JOB_PLATFORM),
        }
    )


def curate(
    raw: DataFrame,
    year: int | Column,
    position: str = "row_id",
    within: Sequence[str] = (),
    processed_at: str | None = None,
    reread: bool = False,
) -> DataFrame:
    """Clean, deduplicate and enrich raw claims into the 30 curated columns, with one shuffle.

    ``position`` is the column holding the source file's row order. To curate several files independently in one call,
    pass their identifying columns as ``within``; these are kept in the output. ``reread`` avoids shuffling most rows,
    which is worthwhile when ``raw`` is a columnar table and all columns are needed.
    """
    deduplicated = dedupe_claims(clean_claims(raw), position, within, reread)
    columns = dict.fromkeys([*CURATED_TYPES, *within])
    return add_lineage(add_measures(deduplicated), year, processed_at).select(*columns)
