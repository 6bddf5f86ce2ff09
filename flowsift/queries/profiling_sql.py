"""DuckDB reference queries for the profiling jobs."""

from flowsift.queries.shared_sql import UNPIVOTED_FLOWS, UNPIVOTED_NEW_FLOWS
from flowsift.schema import SHAPE_FEATURES

FLOW_COLUMN_PROFILE = f"""
SELECT column_name, count(*) AS row_count,
       count(*) FILTER (raw IS NULL) AS null_count,
       count(*) FILTER (isnan(raw)) AS nan_count,
       count(*) FILTER (isinf(raw) AND raw > 0) AS positive_infinities,
       count(*) FILTER (isinf(raw) AND raw < 0) AS negative_infinities,
       100 * (null_count + nan_count) / row_count AS missing_percent,
       min(value) AS lowest, max(value) AS highest
FROM {UNPIVOTED_FLOWS} GROUP BY column_name
"""

MISSING_VALUE_RANKING = f"""
SELECT column_name, null_count + nan_count AS missing_count, missing_percent,
       row_number() OVER (ORDER BY missing_count DESC, column_name) AS place
FROM ({FLOW_COLUMN_PROFILE}) WHERE missing_count > 0
"""

DISTINCT_VALUE_PROFILE = f"""
SELECT column_name, count(*) AS distinct_values, count(*) = 1 AS is_constant
FROM (SELECT DISTINCT column_name, CASE WHEN NOT isnan(raw) THEN raw END FROM {UNPIVOTED_FLOWS}) GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS (SELECT * FROM {UNPIVOTED_FLOWS} JOIN flow_columns USING (column_name)),
    pairs AS (
        SELECT a.column_name AS first_column, b.column_name AS second_column,
               count(a.value + b.value) AS pair_rows, abs(corr(a.value, b.value)) AS r
        FROM cells a JOIN cells b ON a.flow_id = b.flow_id AND a.ordinal < b.ordinal GROUP BY ALL
    )
SELECT * EXCLUDE (r), CASE WHEN isfinite(r) THEN r END AS abs_correlation,
       coalesce(abs_correlation > 0.95, false) AS is_high
FROM pairs
"""

REDUNDANT_FEATURES = f"""
SELECT second_column AS column_name,
       first(first_column ORDER BY round(abs_correlation, 9) DESC, first_column) AS closest_column,
       max(abs_correlation) AS abs_correlation, count(*) AS similar_columns
FROM ({FEATURE_CORRELATIONS}) WHERE is_high GROUP BY second_column
"""

LABEL_DISTRIBUTION = """
SELECT label, flow_count, flow_count / sum(flow_count) OVER () AS share, attacks / sum(attacks) OVER () AS attack_share,
       row_number() OVER (ORDER BY flow_count DESC, label) AS place
FROM (
    SELECT label, count(*) AS flow_count, CASE WHEN label <> 'BENIGN' THEN count(*) END AS attacks
    FROM flows WHERE label IS NOT NULL GROUP BY label
)
"""

_SKEWNESS_AND_KURTOSIS = """
    CASE WHEN count(value) > 2 AND min(value) < max(value) THEN skewness(centred) ELSE 0 END AS skewness,
    CASE WHEN count(value) = 3 THEN NULL
         WHEN count(value) > 3 AND min(value) < max(value) THEN kurtosis(centred) ELSE 0 END AS kurtosis
"""

FEATURE_MOMENTS = f"""
SELECT column_name, count(value) AS value_count, {_SKEWNESS_AND_KURTOSIS}
FROM (SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS centred FROM {UNPIVOTED_FLOWS})
WHERE column_name IN {SHAPE_FEATURES} GROUP BY column_name
"""

CLASS_FEATURE_PROFILE = f"""
SELECT label, column_name, count(value) AS value_count, avg(value) AS mean_value, stddev_samp(value) AS std_value,
       {_SKEWNESS_AND_KURTOSIS}
FROM (SELECT *, value - avg(value) OVER (PARTITION BY label, column_name) AS centred FROM {UNPIVOTED_FLOWS})
WHERE label IS NOT NULL AND column_name IN {SHAPE_FEATURES} GROUP BY label, column_name
"""

# Use a relative tolerance: interpolating between two equal values can introduce floating-point error.
_IS_BELOW_CAP = "value < low_cap - 1e-13 * abs(low_cap)"
_IS_ABOVE_CAP = "value > high_cap + 1e-13 * abs(high_cap)"

PERCENTILE_CAPS = f"""
SELECT column_name, low_cap, high_cap, count(value) AS value_count,
       count(*) FILTER ({_IS_BELOW_CAP}) AS raised_values, count(*) FILTER ({_IS_ABOVE_CAP}) AS lowered_values
FROM {UNPIVOTED_FLOWS} JOIN (
    SELECT column_name, quantile_cont(value, 0.01) AS low_cap, quantile_cont(value, 0.99) AS high_cap
    FROM {UNPIVOTED_FLOWS} GROUP BY ALL
) USING (column_name) GROUP BY column_name, low_cap, high_cap
"""

NEW_FLOW_DRIFT = f"""
WITH training AS (
    SELECT column_name, avg((value IS NULL)::INT) AS train_missing_share, avg(value) AS mean,
           stddev_pop(value) AS deviation, quantile_cont(value, 0.01) AS low_cap, quantile_cont(value, 0.99) AS high_cap
    FROM {UNPIVOTED_FLOWS} GROUP BY ALL
)
SELECT column_name, train_missing_share, avg((value IS NULL)::INT) AS new_missing_share, low_cap, high_cap,
       avg(({_IS_BELOW_CAP} OR {_IS_ABOVE_CAP})::INT) AS outside_share,
       avg((value - mean) / nullif(deviation, 0)) AS mean_shift
FROM {UNPIVOTED_NEW_FLOWS} JOIN training USING (column_name) GROUP BY ALL
"""
