"""DuckDB reference queries for the class-balancing jobs that do not use randomness."""

BALANCED_CLASS_WEIGHTS = """
SELECT flow_id, label, count(*) OVER () / (count(DISTINCT label) OVER () * count(*) OVER (PARTITION BY label)) AS weight
FROM flows WHERE label IS NOT NULL
"""

OVERSAMPLING_PLAN = """
SELECT label, flow_count,
       CASE WHEN flow_count = max(flow_count) OVER () THEN 'majority' WHEN flow_count < 2 THEN 'too_few'
            WHEN flow_count >= 100000 THEN 'target_met' ELSE 'oversample' END AS status,
       CASE status WHEN 'oversample' THEN 100000 ELSE flow_count END AS target_rows,
       target_rows - flow_count AS rows_to_add
FROM (SELECT label, count(*) AS flow_count FROM flows WHERE label IS NOT NULL GROUP BY label)
"""
