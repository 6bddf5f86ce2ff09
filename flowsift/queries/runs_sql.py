"""DuckDB reference query for the findings of the data understanding phase."""

from flowsift.queries.shared_sql import ALIGNED_CSV_TABLES

CAPTURE_COLUMN_FINDINGS = f"""
WITH {ALIGNED_CSV_TABLES},
    cells AS (
        SELECT *, CASE WHEN is_infinite THEN (if(field LIKE '%-%', '-', '') || 'inf')::DOUBLE ELSE number END AS value
        FROM aligned SEMI JOIN readable USING (file_id) WHERE folder = 'capture'
    ),
    redundant AS (
        SELECT b.column_name FROM cells a JOIN cells b ON a.line_id = b.line_id AND a.ordinal < b.ordinal
        WHERE b.kind <> 'text' GROUP BY a.column_name, b.column_name
        HAVING isfinite(corr(a.number, b.number)) AND abs(corr(a.number, b.number)) > 0.95
    ),
    first_names AS (
        SELECT header_name FROM headers WHERE file_id = (SELECT min(file_id) FROM readable WHERE folder = 'capture')
    )
SELECT column_name, count(*) AS row_count,
       count(*) FILTER (CASE kind WHEN 'text' THEN coalesce(field, '') = '' ELSE value IS NULL END) AS missing_count,
       count(*) FILTER (kind <> 'text' AND is_infinite) AS infinite_count,
       NOT bool_or(is_bad) AND header_name IN (SELECT * FROM first_names) AS is_valid,
       kind <> 'text' AND count(DISTINCT [value]) = 1 AS is_constant,
       column_name IN (SELECT * FROM redundant) AS is_redundant
FROM cells GROUP BY column_name, header_name, kind
"""
