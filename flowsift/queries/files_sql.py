"""DuckDB reference queries for the CSV jobs."""

from flowsift.queries.shared_sql import (
    ALIGNED_CSV_TABLES,
    CSV_TABLES,
    DECIMAL_PATTERN,
    parse_timestamp_sql,
)
from flowsift.schema import CONNECTION_ALIASES

CAPTURE_LOAD_REPORT = f"""
WITH {CSV_TABLES},
    report AS (
        SELECT file_id,
               CASE WHEN NOT present THEN 'absent' WHEN header_line IS NULL THEN 'empty'
                    WHEN max(surplus) > 0 THEN 'broken' ELSE 'loaded' END AS status,
               count(line_id) AS line_count,
               count(*) FILTER (surplus < 0) AS short_lines,
               count(*) FILTER (surplus > 0) AS long_lines
        FROM csv_files LEFT JOIN lines USING (file_id, folder)
        WHERE folder = 'capture' GROUP BY file_id, present, header_line
    ),
    first_names AS (
        SELECT header_name FROM headers WHERE file_id = (SELECT min(file_id) FROM report WHERE status = 'loaded')
    ),
    differences AS (
        SELECT file_id, 'loaded' AS status,
               (SELECT count(*) FROM first_names) - count(first_names.header_name) AS lacking_columns,
               count(*) - count(first_names.header_name) AS extra_columns
        FROM headers LEFT JOIN first_names USING (header_name) GROUP BY file_id
    )
SELECT * FROM report LEFT JOIN differences USING (file_id, status)
"""

VALIDATE_FILE_SCHEMAS = f"""
WITH {ALIGNED_CSV_TABLES},
    checked AS (
        SELECT file_id, header_name, kind AS expected_kind,
               CASE WHEN kind IS NOT NULL AND position IS NOT NULL THEN coalesce(bad, 0) END AS bad_values,
               CASE WHEN kind IS NULL THEN 'unexpected' WHEN position IS NULL THEN 'missing'
                    WHEN bad > 0 THEN 'mismatch' ELSE 'ok' END AS status
        FROM (SELECT file_id, header_name, kind FROM readable JOIN flow_columns ON true)
        FULL JOIN (SELECT * FROM headers SEMI JOIN readable USING (file_id)) USING (file_id, header_name)
        LEFT JOIN (SELECT file_id, header_name, count(*) AS bad FROM aligned WHERE is_bad GROUP BY ALL)
            USING (file_id, header_name)
    )
SELECT *, NOT bool_or(status IN ('missing', 'mismatch')) OVER (PARTITION BY file_id) AS file_passes FROM checked
"""

_ALIAS_VALUES = ", ".join(
    f"('{column}', '{alias}', {rank})"
    for column, aliases in CONNECTION_ALIASES.items()
    for rank, alias in enumerate(aliases)
)
_CONNECTION_PIVOT_EXPRS = ", ".join(
    f"max(nullif(field, '')) FILTER (role = '{column}') AS {column}"
    for column in CONNECTION_ALIASES
)

READ_UPLOADED_FILES = f"""
WITH {CSV_TABLES},
    roles AS (
        SELECT file_id, role, arg_min(position, preference) AS position
        FROM headers JOIN (VALUES {_ALIAS_VALUES}) aliases(role, header_name, preference) USING (header_name) GROUP BY ALL
    ),
    uploaded AS (
        SELECT line_id, file_id, {_CONNECTION_PIVOT_EXPRS}
        FROM fields JOIN readable USING (file_id) LEFT JOIN roles USING (file_id, position)
        WHERE folder = 'upload' GROUP BY ALL
    )
SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(dst_port), '{DECIMAL_PATTERN}') AND try_cast(dst_port AS DOUBLE) % 1 = 0
         THEN try_cast(try_cast(dst_port AS DOUBLE) AS BIGINT) END AS dst_port,
    {parse_timestamp_sql("flow_time")} AS flow_time
) FROM uploaded
"""

ALIGN_UPLOAD_FEATURES = f"""
WITH {ALIGNED_CSV_TABLES}
SELECT line_id, file_id, list(number ORDER BY ordinal) AS features
FROM aligned SEMI JOIN readable USING (file_id) WHERE folder = 'upload' AND kind <> 'text' GROUP BY ALL
"""

COLUMN_TYPES_AND_PREVIEW = rf"""
WITH {ALIGNED_CSV_TABLES},
    stated AS (
        SELECT *, CASE WHEN is_lacking AND kind <> 'text' THEN '0' WHEN NOT is_void THEN trim(field) END AS value
        FROM aligned SEMI JOIN readable USING (file_id) WHERE folder = 'capture'
    )
SELECT column_name, ordinal, count(*) AS row_count,
       CASE WHEN bool_and(regexp_full_match(value, '[+-]?\d+') AND try_cast(value AS BIGINT) IS NOT NULL)
                     FILTER (value IS NOT NULL) THEN 'bigint'
            WHEN bool_or(NOT regexp_full_match(value, '{DECIMAL_PATTERN}') AND NOT is_infinite) THEN 'string'
            ELSE 'double' END AS data_type,
       list(value ORDER BY file_id, line_id)[:5] AS preview
FROM stated GROUP BY column_name, ordinal
"""
