"""DuckDB reference queries for the prediction store and its export."""

LATEST_PREDICTIONS = """
SELECT * FROM detections QUALIFY row_number() OVER (PARTITION BY detection_id ORDER BY scored_at DESC, run_id DESC) = 1
"""

EXPORTED_PREDICTIONS = """
SELECT * REPLACE (
    nullif(model, '') AS model, nullif(flow_time, '') AS flow_time, nullif(src_ip, '') AS src_ip,
    nullif(dst_ip, '') AS dst_ip, nullif(protocol, '') AS protocol, nullif(service, '') AS service,
    nullif(predicted_attack_type, '') AS predicted_attack_type
) FROM detections
"""
