"""DuckDB SQL query for standardized prescriber profiles. Clustering and PCA have no SQL equivalent."""

from rxledger.operators.scaling import PROFILE_FEATURES
from rxledger.queries.cohorts_sql import PRESCRIBER_PROFILES

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS z_{name}"
    for name in PROFILE_FEATURES
)

STANDARDIZE_PROFILES = (
    f"SELECT prescriber_npi, {_Z_SCORES} FROM ({PRESCRIBER_PROFILES})"
)
