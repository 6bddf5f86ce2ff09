"""A copy of the sample tables with synthetic edge cases injected for testing."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.helpers import TABLES

_NULLABLE_PREDICATES = {
    "flows": lambda name: name != "flow_id",
    "new_flows": lambda name: name != "record_id",
    "detections": lambda name: name
    in ("flow_time", "src_ip", "dst_ip", "dst_port", "protocol", "service"),
    "test_labels": lambda name: name == "label",
}
_EDGE_CASE_LABELS = ["benign", "BENIGN ", "", "it's a \\ ${label}", "\U0001f600", "Ａ"]
_EDGE_CASE_SCORES = [
    {"model": "one_class", "classes": ["BENIGN"], "probabilities": [1.0]},
    {
        "model": "all_zero",
        "classes": ["Port Sweep", "BENIGN"],
        "probabilities": [0.0, 0.0],
    },
    {
        "model": "tied",
        "classes": ["\U0001f600", "Ａ", "unseen"],
        "probabilities": [0.25, 0.25, 0.125],
    },
]


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    """Copy the tables with random nulls, unusual labels and duplicate detections, shuffled into three files each."""
    rng = np.random.default_rng(7)
    for name in TABLES:
        table = _add_edge_case_rows(name, pq.read_table(f"{source_dir}/{name}.parquet"))
        # Rows with the same ID get the same nulls, so that duplicate detections stay identical.
        _, id_indices = np.unique(table.column(0), return_inverse=True)
        for index, column in enumerate(table.column_names):
            if name in _NULLABLE_PREDICATES and _NULLABLE_PREDICATES[name](column):
                values_with_nulls = pc.if_else(
                    rng.random(len(table))[id_indices] < 0.02, None, table[column]
                )
                table = table.set_column(index, column, values_with_nulls)
        if name == "detections":
            table = pa.concat_tables([table, table.take([0] * 200)])
        table_dir = target_dir / f"{name}.parquet"
        table_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices), table_dir / f"part-{file_index}.parquet"
            )


def _add_edge_case_rows(name: str, table: pa.Table) -> pa.Table:
    rows = table.to_pylist()
    for column in {"label", "predicted_attack_type"} & set(table.column_names):
        for row, label in zip(rows, _EDGE_CASE_LABELS * 3):
            row[column] = label
    if name == "detections":
        rows[0] |= {"detection_id": -1, "confidence": 1.0}
    if name == "test_scores":
        sample_ids = sorted({row["sample_id"] for row in rows})
        rows += [
            {"sample_id": sample_id, **score}
            for sample_id in sample_ids[:30]
            for score in _EDGE_CASE_SCORES
        ]
    return pa.Table.from_pylist(rows, table.schema)
