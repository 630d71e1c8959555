"""DuckDB SQL queries for request validation and encoding, excluding model predictions."""

from rxledger.operators.features import CATEGORICAL_FEATURES, FEATURES
from rxledger.operators.requests import REQUEST_FIELDS
from rxledger.queries.cost_model_sql import CATEGORY_CODES, PREPARE_TRAINING_SET
from rxledger.queries.inputs_sql import WHITE_SPACE, number

_PARSED_BODY = "CASE WHEN json_valid(body) THEN body::JSON END"


def _extract_string(key: str) -> str:
    return f"CASE WHEN json_type(request, '$.{key}') = 'VARCHAR' THEN request ->> '$.{key}' END"


def _extract_number(key: str) -> str:
    return number(f"(request ->> '$.{key}')")


def _build_validation_query(relation: str, passthrough_columns: str) -> str:
    """Build a query that validates the JSON ``request`` column of ``relation``."""
    return f"""
    SELECT {passthrough_columns}, errors = [] AS is_valid, errors,
           {", ".join(f"CASE WHEN errors = [] THEN {name} END AS {name}" for name in REQUEST_FIELDS)}
    FROM (
        SELECT *, CASE WHEN is_object THEN [fault FOR fault IN [
                      if(state IS NOT NULL, NULL, 'state'),
                      if(specialty IS NOT NULL, NULL, 'specialty'),
                      if(drug_type IN ('brand', 'generic'), NULL, 'drug_type'),
                      if(total_claims >= 1, NULL, 'total_claims'),
                      if(total_beneficiaries >= 0, NULL, 'total_beneficiaries'),
                      if(drug_name IS NOT NULL, NULL, 'drug_name')
                  ] IF fault IS NOT NULL] ELSE ['body'] END AS errors
        FROM (
            SELECT {passthrough_columns}, json_type(request) = 'OBJECT' AS is_object,
                   regexp_replace(upper({_extract_string("state")}), '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g') AS state,
                   {_extract_string("specialty")} AS specialty, lower({_extract_string("drug_type")}) AS drug_type,
                   {_extract_number("total_claims")} AS total_claims,
                   if(json_exists(request, '$.total_beneficiaries'), {_extract_number("total_beneficiaries")}, 0)
                       AS total_beneficiaries,
                   if(json_exists(request, '$.drug_name'), {_extract_string("drug_name")}, 'Unknown') AS drug_name
            FROM {relation}
        )
    )"""


_CALLS = f"(SELECT request_id, {_PARSED_BODY} AS request FROM (SELECT DISTINCT * FROM cost_requests))"

_BATCHES = f"""(
    SELECT batch_id, CASE WHEN json_type({_PARSED_BODY}, '$.requests') = 'ARRAY'
                          THEN json_extract({_PARSED_BODY}, '$.requests[*]') END AS items
    FROM (SELECT DISTINCT * FROM cost_request_batches))"""

_ITEMS = f"""(
    SELECT batch_id, len(items) AS size, (generate_subscripts(items, 1) - 1)::INTEGER AS item_index,
           unnest(items) AS request
    FROM {_BATCHES})"""

_VALIDATED_ITEMS = _build_validation_query(_ITEMS, "batch_id, size, item_index")

VALIDATE_REQUESTS = _build_validation_query(_CALLS, "request_id")
EXPLODE_REQUEST_BATCHES = (
    f"SELECT * EXCLUDE (size) FROM ({_VALIDATED_ITEMS}) WHERE size <= 100"
)

_INPUT_FEATURES = (
    f"CASE WHEN is_valid THEN struct_pack({', '.join(REQUEST_FIELDS)}) END"
)

SCORE_REQUESTS = f"""
    SELECT request_id, if(is_valid, 'success', 'rejected') AS status, {_INPUT_FEATURES} AS input_features,
           CASE WHEN is_valid THEN '1.0.0' END AS model_version
    FROM ({VALIDATE_REQUESTS})"""

SCORE_BATCH_ITEMS = f"""
    SELECT batch_id, item_index, if(is_valid, 'success', 'error') AS status, errors, {_INPUT_FEATURES} AS input,
           count(*) OVER batch AS total, count(*) FILTER (is_valid) OVER batch AS succeeded,
           count(*) FILTER (NOT is_valid) OVER batch AS failed
    FROM ({EXPLODE_REQUEST_BATCHES}) WINDOW batch AS (PARTITION BY batch_id)"""

SCORE_REQUEST_BATCHES = f"""
    WITH judged AS (
        SELECT batch_id, len(items) AS size,
               CASE WHEN items IS NULL OR batch_id IN (SELECT batch_id FROM ({_VALIDATED_ITEMS}) WHERE NOT is_valid)
                    THEN 'invalid' WHEN len(items) > 100 THEN 'too_large' ELSE 'scored' END AS status
        FROM {_BATCHES}
    )
    SELECT batch_id, status, CASE WHEN status = 'scored' THEN size END AS total, total AS succeeded,
           total - succeeded AS failed
    FROM judged"""

_CODES = ", ".join(
    f"coalesce((SELECT code FROM codes WHERE feature = '{name}' AND category = {name}), -1)"
    for name in CATEGORICAL_FEATURES
)

ENCODE_REQUESTS = f"""
    WITH codes AS MATERIALIZED ({CATEGORY_CODES})
    SELECT request_id, features,
           [name FOR name, place IN {list(CATEGORICAL_FEATURES)} IF features[place] = -1] AS unseen
    FROM (
        SELECT request_id, [{_CODES}, total_claims, total_beneficiaries] AS features
        FROM ({VALIDATE_REQUESTS}) WHERE is_valid
    )"""

UNSEEN_REQUEST_NAMES = f"""
    SELECT feature, category, count(*) AS request_count
    FROM (FROM ({VALIDATE_REQUESTS}) UNPIVOT (category FOR feature IN (state, specialty, drug_type, drug_name)))
    ANTI JOIN ({CATEGORY_CODES}) USING (feature, category)
    GROUP BY 1, 2"""


def _build_drift_query(feature: str) -> str:
    """Build a query that measures one feature's daily drift between the request and training distributions."""
    is_categorical = feature in CATEGORICAL_FEATURES
    out_of_domain = (
        "trained = 0"
        if is_categorical
        else "trained_up_to = 0 OR trained_up_to - trained = training_rows"
    )
    distance = (
        "sum(abs(asked / requests - trained / training_rows)) / 2"
        if is_categorical
        else "max(abs(asked_up_to / requests - trained_up_to / training_rows))"
    )
    return f"""
    SELECT request_day, '{feature}' AS feature, sum(asked)::BIGINT AS request_count,
           CASE WHEN sum(trained) > 0 THEN {distance} END AS distance,
           CASE WHEN sum(trained) > 0 THEN sum(if({out_of_domain}, asked, 0))::BIGINT END AS outside_count
    FROM (
        SELECT *, sum(asked) OVER whole AS requests, sum(trained) OVER whole AS training_rows,
               sum(asked) OVER so_far AS asked_up_to, sum(trained) OVER so_far AS trained_up_to
        FROM (
            SELECT request_day, value, sum(asked) AS asked, sum(1 - asked) AS trained
            FROM (
                SELECT request_day, {feature} AS value, 1 AS asked FROM valid
                UNION ALL SELECT request_day, {feature}, 0 FROM training, (SELECT DISTINCT request_day FROM valid)
            )
            GROUP BY 1, 2
        )
        WINDOW whole AS (PARTITION BY request_day), so_far AS (PARTITION BY request_day ORDER BY value)
    )
    GROUP BY 1"""


REQUEST_DRIFT = f"""
    WITH training AS ({PREPARE_TRAINING_SET}),
    valid AS (
        SELECT *, make_timestamp(epoch_us(sent_at))::DATE AS request_day
        FROM (
            FROM ({VALIDATE_REQUESTS}) JOIN (SELECT DISTINCT request_id, sent_at FROM cost_requests) USING (request_id)
            UNION ALL BY NAME
            FROM ({EXPLODE_REQUEST_BATCHES})
            JOIN (SELECT DISTINCT batch_id, sent_at FROM cost_request_batches) USING (batch_id)
        )
        WHERE is_valid
    )
    {" UNION ALL ".join(map(_build_drift_query, FEATURES))}"""
