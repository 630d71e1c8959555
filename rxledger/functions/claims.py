"""Row-level claim metrics. They expect the curated column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxledger.functions.numbers import ratio, round_half_up
from rxledger.functions.text import has_visible_text

SUPPRESSED = "suppressed"
DRUG_TYPES = ("brand", "generic")


def cost_per_claim() -> Column:
    """Return the unrounded cost per claim, or null if there are no claims."""
    return ratio(F.col("total_drug_cost"), F.col("total_claims"))


def cost_per_beneficiary() -> Column:
    """Return the unrounded cost per beneficiary, or null if the beneficiary count is suppressed or zero."""
    return ratio(F.col("total_drug_cost"), F.col("total_beneficiaries"))


def senior_claim_rate(null_flag_is_clear: bool = False) -> Column:
    """Return the share of claims from patients aged 65 or older, to 4 decimals, or null if it is suppressed.

    By default, as in the curated table, a null suppression flag also gives a null rate. ``null_flag_is_clear``
    treats such a row as not suppressed.
    """
    flag = F.col("senior_suppression_flag")
    not_suppressed = (
        ~flag.eqNullSafe(SUPPRESSED) if null_flag_is_clear else flag != SUPPRESSED
    )
    return F.when(
        not_suppressed,
        round_half_up(ratio(F.col("senior_total_claims"), F.col("total_claims")), 4),
    )


def drug_type(ignore_white_space: bool = False) -> Column:
    """Return 'brand' if the row has a brand name, else 'generic'. A whitespace-only name counts unless ignored."""
    brand = F.col("brand_name")
    has_brand = has_visible_text(brand) if ignore_white_space else brand != ""
    return F.when(has_brand, "brand").otherwise("generic")
