"""DuckDB reference queries for the dashboard jobs."""

from flowsift.queries.shared_sql import IS_ATTACK, parse_timestamp_sql

ATTACKS = f"""(
    SELECT *, if(confidence >= 0.9::DOUBLE, 'High', 'Medium') AS severity, {parse_timestamp_sql("flow_time")} AS started_at
    FROM detections WHERE {IS_ATTACK}
)"""

TRAFFIC_OVERVIEW = f"""
SELECT count(*) AS total_records,
       count(*) FILTER (predicted_attack_type = 'BENIGN') AS benign_records,
       total_records - benign_records AS unfiltered_attacks,
       count(*) FILTER ({IS_ATTACK}) AS filtered_attacks,
       count(DISTINCT predicted_attack_type) FILTER ({IS_ATTACK}) AS attack_types,
       benign_records / nullif(total_records, 0) AS benign_share,
       filtered_attacks / nullif(total_records, 0) AS attack_share
FROM detections
"""

DASHBOARD_PANELS = f"""
WITH attacks AS {ATTACKS},
    items(panel, item, size) AS (
        SELECT 'all_protocols', protocol, 5 FROM detections
        UNION ALL SELECT 'attack_types', predicted_attack_type, NULL FROM attacks
        UNION ALL SELECT 'severity', severity, NULL FROM attacks
        UNION ALL SELECT 'sources', src_ip, 10 FROM attacks
        UNION ALL SELECT 'targets', dst_ip, 10 FROM attacks
        UNION ALL SELECT 'protocols', protocol, 10 FROM attacks
        UNION ALL SELECT 'services', service, 10 FROM attacks
        UNION ALL SELECT 'ports', dst_port::VARCHAR, 10 FROM attacks
    )
SELECT panel, item, records, row_number() OVER (PARTITION BY panel ORDER BY records DESC, item) AS place
FROM (SELECT *, count(*) AS records FROM items WHERE item IS NOT NULL GROUP BY ALL)
QUALIFY size IS NULL OR place <= size
"""

CONFIDENT_ATTACKS = f"""
SELECT detection_id, run_id, started_at, src_ip, dst_ip, dst_port, predicted_attack_type, confidence, severity
FROM {ATTACKS}
"""

ATTACK_TYPE_SUMMARY = f"""
SELECT predicted_attack_type, count(*) AS attacks, avg(confidence) AS mean_confidence,
       count(*) FILTER (severity = 'High') AS high_severity, count(*) FILTER (severity = 'Medium') AS medium_severity
FROM {ATTACKS} GROUP BY ALL
"""

CONFIDENCE_HISTOGRAM = f"""
SELECT bin_no, bin_no / 20 AS lower_edge, (bin_no + 1) / 20 AS upper_edge, count(confidence) AS attacks
FROM range(20) bins(bin_no) LEFT JOIN {ATTACKS} ON least(floor(confidence * 20), 19) = bin_no GROUP BY bin_no
"""

CONFIDENCE_SUMMARY = f"""
SELECT count(*) AS attacks, avg(confidence) AS mean_confidence, stddev_samp(confidence) AS std_confidence,
       min(confidence) AS lowest, quantile_cont(confidence, 0.25) AS lower_quartile,
       quantile_cont(confidence, 0.5) AS median_confidence, quantile_cont(confidence, 0.75) AS upper_quartile,
       max(confidence) AS highest
FROM {ATTACKS}
"""


def _with_time_unit(window_spec: str) -> str:
    return f"""(
        SELECT *, epoch_us(max(started_at) OVER span) - epoch_us(min(started_at) OVER span) AS microseconds,
               CASE WHEN microseconds >= 31 * 86400000000 THEN 'day'
                    WHEN microseconds >= 2 * 86400000000 THEN 'hour' ELSE 'minute' END AS time_unit
        FROM {ATTACKS} WHERE started_at IS NOT NULL WINDOW span AS ({window_spec})
    )"""


_PERIOD_COUNTS = "date_trunc(time_unit, started_at)::TIMESTAMP AS period_start, time_unit, count(*) AS attacks"

ATTACK_TIMELINE = f"SELECT {_PERIOD_COUNTS} FROM {_with_time_unit('')} GROUP BY ALL"

ATTACK_TIMELINE_PER_RUN = f"SELECT run_id, {_PERIOD_COUNTS} FROM {_with_time_unit('PARTITION BY run_id')} GROUP BY ALL"

TOP_ADDRESSES_PER_RUN = f"""
SELECT run_id, direction, row_number() OVER (PARTITION BY run_id, direction ORDER BY attacks DESC, address) AS place,
       address, attacks
FROM (
    SELECT run_id, 'source' AS direction, src_ip AS address, count(*) AS attacks FROM {ATTACKS} GROUP BY ALL
    UNION ALL SELECT run_id, 'destination', dst_ip, count(*) FROM {ATTACKS} GROUP BY ALL
) WHERE address IS NOT NULL QUALIFY place <= 10
"""

MOST_CONFIDENT_ATTACKS = f"""
SELECT row_number() OVER (ORDER BY confidence DESC, detection_id, run_id) AS place, detection_id, run_id, flow_time,
       src_ip, dst_ip, dst_port, protocol, service, predicted_attack_type, confidence
FROM {ATTACKS} QUALIFY place <= 10
"""

RESULTS_PAGES = """
SELECT row_index // 25 + 1 AS page_no, row_index % 25 + 1 AS line_no, (count(*) OVER () + 24) // 25 AS total_pages,
       detection_id, run_id, predicted_attack_type, confidence
FROM (
    SELECT *, row_number() OVER (ORDER BY scored_at, run_id, detection_id) - 1 AS row_index
    FROM detections WHERE confidence >= 0.7::DOUBLE
)
"""

SECOND_RESULTS_PAGE = (
    f"SELECT * EXCLUDE (page_no, total_pages) FROM ({RESULTS_PAGES}) WHERE page_no = 2"
)

HEAVY_ATTACK_SOURCES = f"""
SELECT src_ip, count(*) AS attacks_estimate, (sum(count(*)) OVER ())::BIGINT AS total_attacks
FROM {ATTACKS} WHERE src_ip IS NOT NULL GROUP BY src_ip QUALIFY 200 * attacks_estimate >= total_attacks
"""
