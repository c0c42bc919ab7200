"""Flow features used by the detector: the 19 defaults or user-selected capture columns."""

import re
from collections.abc import Mapping, Sequence

# Maps each feature's column name to its CSV header, in feature order.
Features = Mapping[str, str]

HEADER_NAMES = {
    "destination_port": "Destination Port",
    "flow_duration": "Flow Duration",
    "total_fwd_packets": "Total Fwd Packets",
    "total_backward_packets": "Total Backward Packets",
    "total_length_of_fwd_packets": "Total Length of Fwd Packets",
    "total_length_of_bwd_packets": "Total Length of Bwd Packets",
    "flow_bytes_s": "Flow Bytes/s",
    "flow_packets_s": "Flow Packets/s",
    "fwd_packet_length_mean": "Fwd Packet Length Mean",
    "bwd_packet_length_mean": "Bwd Packet Length Mean",
    "flow_iat_mean": "Flow IAT Mean",
    "syn_flag_count": "SYN Flag Count",
    "ack_flag_count": "ACK Flag Count",
    "psh_flag_count": "PSH Flag Count",
    "average_packet_size": "Average Packet Size",
    "init_win_bytes_forward": "Init_Win_bytes_forward",
    "init_win_bytes_backward": "Init_Win_bytes_backward",
    "active_mean": "Active Mean",
    "idle_mean": "Idle Mean",
}

FEATURES = tuple(HEADER_NAMES)

# CSV header of the raw label column, and the only label value that marks benign traffic.
LABEL_HEADER = "Label"
BENIGN_LABEL = "BENIGN"


def map_headers_to_features(headers: Sequence[str]) -> Features:
    """Return a column-to-header mapping. Non-default features get a positional prefix to avoid name collisions."""
    if not headers or len(set(headers)) < len(headers) or LABEL_HEADER in headers:
        raise ValueError(
            f"features must be one or more distinct headers other than {LABEL_HEADER}, got {headers}"
        )
    default_columns = {header: column for column, header in HEADER_NAMES.items()}
    return {
        default_columns.get(header)
        or f"f{position}_{re.sub('[^a-z0-9]+', '_', header.lower())}": header
        for position, header in enumerate(headers, start=1)
    }
