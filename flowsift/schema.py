"""Schema definitions for flow tables: column names, the capture file format and feature groups."""

import re
from typing import NamedTuple

FLOW_ID = "flow_id"
RECORD_ID = "record_id"
LABEL = "label"
BENIGN = "BENIGN"
SEED = 42

# Identifier and label columns, which are never used as features.
NON_FEATURE_COLUMNS = frozenset(
    {FLOW_ID, RECORD_ID, LABEL, "label_code", "line_id", "file_id"}
)


class ExpectedColumn(NamedTuple):
    """A capture file column: its CSV header name, flow table column name and type ('int', 'float' or 'text')."""

    header_name: str
    column_name: str
    kind: str


# Header names of a flow meter capture file mapped to their data types, in file order.
CAPTURE_COLUMN_TYPES = {
    "Destination Port": "int",
    "Flow Duration": "int",
    "Total Fwd Packets": "int",
    "Total Backward Packets": "int",
    "Total Length of Fwd Packets": "int",
    "Total Length of Bwd Packets": "int",
    "Fwd Packet Length Max": "int",
    "Fwd Packet Length Min": "int",
    "Fwd Packet Length Mean": "float",
    "Fwd Packet Length Std": "float",
    "Bwd Packet Length Max": "int",
    "Bwd Packet Length Min": "int",
    "Bwd Packet Length Mean": "float",
    "Bwd Packet Length Std": "float",
    "Flow Bytes/s": "float",
    "Flow Packets/s": "float",
    "Flow IAT Mean": "float",
    "Flow IAT Std": "float",
    "Flow IAT Max": "int",
    "Flow IAT Min": "int",
    "Fwd IAT Total": "int",
    "Fwd IAT Mean": "float",
    "Fwd IAT Std": "float",
    "Fwd IAT Max": "int",
    "Fwd IAT Min": "int",
    "Bwd IAT Total": "int",
    "Bwd IAT Mean": "float",
    "Bwd IAT Std": "float",
    "Bwd IAT Max": "int",
    "Bwd IAT Min": "int",
    "Fwd PSH Flags": "int",
    "Bwd PSH Flags": "int",
    "Fwd URG Flags": "int",
    "Bwd URG Flags": "int",
    "Fwd Header Length": "int",
    "Bwd Header Length": "int",
    "Fwd Packets/s": "float",
    "Bwd Packets/s": "float",
    "Min Packet Length": "int",
    "Max Packet Length": "int",
    "Packet Length Mean": "float",
    "Packet Length Std": "float",
    "Packet Length Variance": "float",
    "FIN Flag Count": "int",
    "SYN Flag Count": "int",
    "RST Flag Count": "int",
    "PSH Flag Count": "int",
    "ACK Flag Count": "int",
    "URG Flag Count": "int",
    "CWE Flag Count": "int",
    "ECE Flag Count": "int",
    "Down/Up Ratio": "int",
    "Average Packet Size": "float",
    "Avg Fwd Segment Size": "float",
    "Avg Bwd Segment Size": "float",
    "Fwd Header Length.1": "int",
    "Fwd Avg Bytes/Bulk": "int",
    "Fwd Avg Packets/Bulk": "int",
    "Fwd Avg Bulk Rate": "int",
    "Bwd Avg Bytes/Bulk": "int",
    "Bwd Avg Packets/Bulk": "int",
    "Bwd Avg Bulk Rate": "int",
    "Subflow Fwd Packets": "int",
    "Subflow Fwd Bytes": "int",
    "Subflow Bwd Packets": "int",
    "Subflow Bwd Bytes": "int",
    "Init_Win_bytes_forward": "int",
    "Init_Win_bytes_backward": "int",
    "act_data_pkt_fwd": "int",
    "min_seg_size_forward": "int",
    "Active Mean": "float",
    "Active Std": "float",
    "Active Max": "int",
    "Active Min": "int",
    "Idle Mean": "float",
    "Idle Std": "float",
    "Idle Max": "int",
    "Idle Min": "int",
    "Label": "text",
}

CAPTURE_COLUMNS = tuple(
    ExpectedColumn(header, re.sub(r"\W+", "_", header).lower(), kind)
    for header, kind in CAPTURE_COLUMN_TYPES.items()
)
FEATURES = tuple(
    column.column_name for column in CAPTURE_COLUMNS if column.kind != "text"
)

# Duration, length and timing features whose distribution shape is profiled.
SHAPE_FEATURES = (
    "flow_duration",
    "total_length_of_fwd_packets",
    "total_length_of_bwd_packets",
    "fwd_packet_length_max",
    "fwd_packet_length_min",
    "fwd_packet_length_mean",
    "fwd_packet_length_std",
    "bwd_packet_length_max",
    "bwd_packet_length_min",
    "bwd_packet_length_mean",
    "bwd_packet_length_std",
    "flow_iat_mean",
    "flow_iat_std",
    "flow_iat_max",
    "flow_iat_min",
    "fwd_iat_total",
    "fwd_iat_mean",
    "fwd_iat_std",
    "fwd_iat_max",
    "fwd_iat_min",
    "bwd_iat_total",
    "bwd_iat_mean",
    "bwd_iat_std",
    "bwd_iat_max",
    "bwd_iat_min",
    "min_packet_length",
    "max_packet_length",
    "packet_length_mean",
    "packet_length_std",
    "packet_length_variance",
    "average_packet_size",
    "avg_fwd_segment_size",
    "avg_bwd_segment_size",
    "active_mean",
    "active_std",
    "active_max",
    "active_min",
    "idle_mean",
    "idle_std",
    "idle_max",
    "idle_min",
)

# Input features for polynomial expansion (squares and pairwise products).
POLYNOMIAL_FEATURES = (
    "flow_duration",
    "total_fwd_packets",
    "total_backward_packets",
    "flow_bytes_s",
    "flow_packets_s",
)

# Accepted header aliases for the connection columns of an uploaded file, in order of preference.
CONNECTION_ALIASES = {
    "src_ip": ("Src IP", "src_ip", "source_ip"),
    "dst_ip": ("Dst IP", "dst_ip", "destination_ip"),
    "dst_port": ("Dst Port", "dst_port", "destination_port"),
    "protocol": ("Protocol", "proto", "protocol"),
    "service": ("Service", "service"),
    "flow_time": ("Timestamp", "timestamp", "Time", "time"),
}
