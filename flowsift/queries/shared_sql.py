"""DuckDB SQL fragments shared by the reference queries."""

from flowsift.schema import FEATURES

DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
IS_ATTACK = "confidence >= 0.7::DOUBLE AND predicted_attack_type <> 'BENIGN'"


def unpivot_features_sql(table: str, id_columns: str) -> str:
    """Build SQL that unpivots features to ``id_columns``, ``column_name``, ``raw`` and ``value`` (finite or null)."""
    features = f"COLUMNS('^({'|'.join(FEATURES)})$')"
    return f"""(
        SELECT *, CASE WHEN isfinite(raw) THEN raw END AS value
        FROM (SELECT {id_columns}, {features}::DOUBLE FROM {table})
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN ({features}))
    )"""


def parse_timestamp_sql(column: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match(trim({column}), '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(trim({column}) AS TIMESTAMP)
        WHEN regexp_full_match(trim({column}), '\d\d/\d\d/\d{{4}} \d\d:\d\d')
            THEN try_strptime(trim({column}), '%m/%d/%Y %H:%M')
    END"""


UNPIVOTED_FLOWS = unpivot_features_sql("flows", "flow_id, label")
UNPIVOTED_NEW_FLOWS = unpivot_features_sql("new_flows", "record_id")

_FEATURE_DEDUP_KEYS = ", ".join(
    f"CASE WHEN NOT isnan({name}::DOUBLE) THEN {name} END" for name in FEATURES
)
DISTINCT_FLOWS = f"""(
    SELECT *, count(*) OVER same AS copies FROM flows
    WINDOW same AS (PARTITION BY {_FEATURE_DEDUP_KEYS}, label) QUALIFY flow_id = min(flow_id) OVER same
)"""

# CTEs: headers(file_id, position, header_name), fields(line_id, file_id, position, field), lines and readable.
CSV_TABLES = r"""
    texts AS (
        SELECT NULL::BIGINT AS line_id, file_id, header_line AS line_text FROM csv_files
        WHERE present AND header_line IS NOT NULL
        UNION ALL
        SELECT line_id, file_id, line_text FROM csv_lines JOIN csv_files USING (file_id)
        WHERE present AND header_line IS NOT NULL AND trim(line_text) <> ''
    ),
    pieces AS (
        SELECT line_id, file_id, unnest(written) AS piece, generate_subscripts(written, 1) AS position
        FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS written FROM texts)
    ),
    unquoted AS (
        SELECT line_id, file_id, position,
               CASE WHEN piece LIKE '"%"' THEN replace(piece[2:-2], '""', '"') ELSE piece END AS field
        FROM pieces
    ),
    fields AS (SELECT * FROM unquoted WHERE line_id IS NOT NULL),
    headers AS (
        SELECT file_id, position, CASE WHEN repeat_no = 0 THEN name ELSE name || '.' || repeat_no END AS header_name
        FROM (
            SELECT *, row_number() OVER (PARTITION BY file_id, name ORDER BY position) - 1 AS repeat_no
            FROM (
                SELECT *, coalesce(nullif(trim(field), ''), 'Unnamed: ' || (position - 1)) AS name
                FROM unquoted WHERE line_id IS NULL
            )
        )
    ),
    lines AS (
        SELECT line_id, file_id, folder, count(*) - any_value(width) AS surplus
        FROM fields JOIN csv_files USING (file_id)
        JOIN (SELECT file_id, count(*) AS width FROM headers GROUP BY ALL) USING (file_id)
        GROUP BY ALL
    ),
    readable AS (
        SELECT file_id, folder FROM csv_files
        WHERE file_id IN (SELECT file_id FROM headers) AND file_id NOT IN (SELECT file_id FROM lines WHERE surplus > 0)
    )
"""

# Adds the aligned CTE: one row per line and expected column, with the raw field and its finite numeric value.
ALIGNED_CSV_TABLES = f"""{CSV_TABLES},
    aligned AS (
        SELECT line_id, file_id, folder, surplus, flow_columns.*, position IS NULL AS is_lacking, field,
               lower(trim(coalesce(field, ''))) IN ('', 'nan') AS is_void,
               coalesce(regexp_full_match(lower(trim(field)), '[+-]?inf(inity)?'), false) AS is_infinite,
               CASE WHEN is_lacking THEN 0
                    WHEN regexp_full_match(trim(field), '{DECIMAL_PATTERN}') THEN try_cast(trim(field) AS DOUBLE)
               END AS number,
               kind <> 'text' AND NOT is_void
                   AND NOT CASE kind WHEN 'int' THEN coalesce(number = floor(number), false)
                                     ELSE number IS NOT NULL OR is_infinite END AS is_bad
        FROM lines JOIN flow_columns ON true
        LEFT JOIN headers USING (file_id, header_name)
        LEFT JOIN fields USING (line_id, file_id, position)
    )
"""

# CTEs: listed(sample_id, model, class_name, score), verdicts (predictions), known (those labelled) and all_classes.
SCORE_TABLES = """
    listed AS (SELECT sample_id, model, unnest(classes) AS class_name, unnest(probabilities) AS score FROM test_scores),
    verdicts AS (
        SELECT sample_id, model, first(class_name ORDER BY score DESC, class_name) AS predicted,
               max(score) AS confidence
        FROM listed GROUP BY ALL
    ),
    known AS (SELECT * FROM verdicts JOIN test_labels USING (sample_id) WHERE label IS NOT NULL),
    all_classes AS (SELECT class_name FROM listed UNION SELECT label FROM test_labels WHERE label IS NOT NULL)
"""
