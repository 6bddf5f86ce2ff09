"""DuckDB reference queries for the cleaning and feature engineering jobs."""

from itertools import combinations_with_replacement

from flowsift.queries.shared_sql import (
    DECIMAL_PATTERN,
    DISTINCT_FLOWS,
    UNPIVOTED_FLOWS,
    UNPIVOTED_NEW_FLOWS,
    unpivot_features_sql,
)
from flowsift.schema import POLYNOMIAL_FEATURES

_NEW_FLOW_TEXT_CELLS = """(
    SELECT * FROM (SELECT flow_time, src_ip, dst_ip, protocol, service FROM new_flows)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (flow_time, src_ip, dst_ip, protocol, service))
)"""

_INTEGER_TYPE = """CASE
    WHEN min(value) > -128 AND max(value) < 127 THEN 'tinyint'
    WHEN min(value) > -32768 AND max(value) < 32767 THEN 'smallint'
    WHEN min(value) > -2147483648 AND max(value) < 2147483647 THEN 'int' ELSE 'bigint'
END"""

NARROW_COLUMN_TYPES = f"""
SELECT table_name, column_name, CASE kind WHEN 'float' THEN 'float' ELSE {_INTEGER_TYPE} END AS narrow_type
FROM (
    SELECT 'flows' AS table_name, column_name, value FROM {UNPIVOTED_FLOWS}
    UNION ALL SELECT 'new_flows', column_name, value FROM {UNPIVOTED_NEW_FLOWS}
) JOIN flow_columns USING (column_name) GROUP BY table_name, column_name, kind
UNION ALL
SELECT 'new_flows', column_name,
       CASE WHEN count(text) > 0 AND count(value) = count(text)
                THEN CASE WHEN bool_and(value % 1 = 0) THEN {_INTEGER_TYPE} ELSE 'float' END
            WHEN 2 * count(DISTINCT [text]) < count(*) THEN 'category' ELSE 'string' END
FROM (
    SELECT *, CASE WHEN regexp_full_match(trim(text), '{DECIMAL_PATTERN}') THEN try_cast(text AS DOUBLE) END AS value
    FROM {_NEW_FLOW_TEXT_CELLS}
) GROUP BY column_name
"""

PRUNE_COLUMNS = f"""
SELECT column_name, missing_share,
       CASE WHEN missing_share > 0.7::DOUBLE THEN 'sparse' WHEN distinct_values = 1 THEN 'constant'
            WHEN is_text AND distinct_values > 50 THEN 'high_cardinality' ELSE 'kept' END AS verdict
FROM (
    SELECT column_name, avg((value IS NULL)::INT) AS missing_share, count(DISTINCT value) AS distinct_values,
           false AS is_text
    FROM {UNPIVOTED_NEW_FLOWS} GROUP BY ALL
    UNION ALL
    SELECT column_name, avg((text IS NULL)::INT), count(DISTINCT text), true FROM {_NEW_FLOW_TEXT_CELLS} GROUP BY ALL
)
"""

DEDUPLICATE_FLOWS = f"SELECT flow_id, label, copies FROM {DISTINCT_FLOWS}"

MODEL_READY_MATRIX = f"""
SELECT flow_id, list(coalesce(value, 0)::FLOAT ORDER BY ordinal) AS features, label
FROM {UNPIVOTED_FLOWS} JOIN flow_columns USING (column_name) WHERE label IS NOT NULL GROUP BY ALL
"""


def _impute_mode_sql(column: str) -> str:
    mode_query = f"SELECT {column} FROM new_flows WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    return f"coalesce({column}, ({mode_query})) AS {column}"


IMPUTE_MOST_FREQUENT = f"""
SELECT record_id, {_impute_mode_sql("protocol")}, {_impute_mode_sql("service")} FROM new_flows
"""

_RATIOS = """
    total_length_of_fwd_packets / (total_fwd_packets::DOUBLE + total_backward_packets + 1e-6) AS flow_bytes_per_packet,
    total_fwd_packets / (total_backward_packets + 1e-6) AS fwd_bwd_packet_ratio
"""

RATIO_FEATURES = f"SELECT flow_id, {_RATIOS} FROM flows"

_POLYNOMIAL_BASE_EXPRS = ", ".join(
    f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS {name}"
    for name in POLYNOMIAL_FEATURES
)
_POLYNOMIAL_TERM_EXPRS = ", ".join(
    f"{a} * {b} AS {a}_{'sq' if a == b else 'x_' + b}"
    for a, b in combinations_with_replacement(POLYNOMIAL_FEATURES, 2)
)

POLYNOMIAL_TERMS = f"SELECT *, {_POLYNOMIAL_TERM_EXPRS} FROM (SELECT flow_id, {_POLYNOMIAL_BASE_EXPRS} FROM flows)"

STANDARDIZE_FEATURES = f"""
SELECT flow_id, list(coalesce(scaled, 0) ORDER BY ordinal) AS features
FROM (
    SELECT flow_id, column_name, coalesce(value, 0) AS filled,
           (filled - avg(filled) OVER feature) / nullif(stddev_pop(filled) OVER feature, 0) AS scaled
    FROM {UNPIVOTED_FLOWS} WINDOW feature AS (PARTITION BY column_name)
) JOIN flow_columns USING (column_name) GROUP BY ALL
"""

SERVING_FEATURES = f"""
WITH filled AS (SELECT column_name, coalesce(value, 0) AS value FROM {UNPIVOTED_FLOWS}),
    caps AS (
        SELECT column_name, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high
        FROM filled GROUP BY ALL
    ),
    learned AS (
        SELECT column_name, low, high, avg(least(greatest(value, low), high)) AS mean,
               stddev_pop(least(greatest(value, low), high)) AS deviation
        FROM filled JOIN caps USING (column_name) GROUP BY ALL
    )
SELECT record_id,
       list(CASE WHEN low = high THEN 0 ELSE (least(greatest(coalesce(value, 0), low), high) - mean) / deviation END
            ORDER BY ordinal) AS features
FROM (SELECT record_id FROM new_flows) JOIN learned ON true JOIN flow_columns USING (column_name)
LEFT JOIN {UNPIVOTED_NEW_FLOWS} USING (record_id, column_name) GROUP BY ALL
"""

_CLASSES = """(
    SELECT label, row_number() OVER (ORDER BY label) - 1 AS label_code, count(*) OVER () AS class_count
    FROM (SELECT DISTINCT label FROM flows WHERE label IS NOT NULL)
)"""

ENCODE_LABELS = f"""
SELECT flow_id, label_code, [(code = label_code)::INT FOR code IN range(class_count)] AS indicators,
       label AS decoded_label
FROM flows LEFT JOIN {_CLASSES} USING (label)
"""

CLEAN_FEATURE_TABLE = f"""
WITH kept AS (SELECT * FROM {DISTINCT_FLOWS} WHERE label IS NOT NULL),
    ratios AS (SELECT flow_id, label, {_RATIOS} FROM kept),
    cells AS (
        SELECT flow_id, label, ordinal, value
        FROM {unpivot_features_sql("kept", "flow_id, label")} JOIN flow_columns USING (column_name)
        UNION ALL SELECT flow_id, label, 1001, flow_bytes_per_packet FROM ratios
        UNION ALL SELECT flow_id, label, 1002, fwd_bwd_packet_ratio FROM ratios
    ),
    caps AS (
        SELECT ordinal, quantile_cont(value, 0.01) AS low, quantile_cont(value, 0.99) AS high FROM cells GROUP BY ALL
        HAVING 10 * count(value) >= 3 * count(*) AND min(value) < max(value)
    )
SELECT flow_id, label_code,
       list(CASE WHEN value IS NULL THEN 0 ELSE least(greatest(value, low), high) END ORDER BY ordinal) AS features
FROM cells JOIN caps USING (ordinal) JOIN {_CLASSES} USING (label) GROUP BY ALL
"""
