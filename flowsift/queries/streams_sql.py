"""DuckDB reference queries for the streaming jobs' sink tables once all available input is processed."""

from flowsift.queries.dashboard_sql import ATTACKS
from flowsift.queries.shared_sql import (
    ALIGNED_CSV_TABLES,
    SCORE_TABLES,
    unpivot_features_sql,
    parse_timestamp_sql,
)

INGESTED_CAPTURES = f"""
WITH {ALIGNED_CSV_TABLES}
SELECT line_id, file_id, surplus > 0 AS is_quarantined,
       list(number ORDER BY ordinal) FILTER (kind <> 'text' AND surplus <= 0) AS features,
       max(nullif(field, '')) FILTER (kind = 'text' AND surplus <= 0) AS label
FROM aligned WHERE folder = 'capture' GROUP BY line_id, file_id, surplus
"""

DAILY_FEATURE_QUALITY = f"""
SELECT flow_day, column_name, count(*) AS records, count(*) FILTER (raw IS NULL OR isnan(raw)) AS missing_count,
       count(*) FILTER (isinf(raw)) AS infinite_count, avg(value) AS mean_value
FROM {unpivot_features_sql("new_flows", parse_timestamp_sql("flow_time") + "::DATE AS flow_day")} WHERE flow_day IS NOT NULL GROUP BY ALL
"""

HOURLY_ATTACKS = f"""
SELECT date_trunc('hour', started_at) AS hour_start, predicted_attack_type, count(*) AS attacks,
       avg(confidence) AS mean_confidence
FROM {ATTACKS} WHERE started_at IS NOT NULL GROUP BY ALL
"""

TOP_ATTACK_SOURCES = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, src_ip) AS place, src_ip, count(*) AS attacks,
       count(*) FILTER (severity = 'High') AS high_severity
FROM {ATTACKS} WHERE src_ip IS NOT NULL GROUP BY src_ip QUALIFY place <= 50
"""

MONITORED_CONFUSION = f"""
WITH {SCORE_TABLES}
SELECT model, label AS actual, predicted, count(*) AS samples, avg(confidence) AS mean_confidence
FROM known GROUP BY ALL
"""
