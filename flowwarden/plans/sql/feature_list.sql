-- The features by position, from 1.
SELECT * FROM (VALUES
    (1, 'destination_port', 'Destination Port'),
    (2, 'flow_duration', 'Flow Duration'),
    (3, 'total_fwd_packets', 'Total Fwd Packets'),
    (4, 'total_backward_packets', 'Total Backward Packets'),
    (5, 'total_length_of_fwd_packets', 'Total Length of Fwd Packets'),
    (6, 'total_length_of_bwd_packets', 'Total Length of Bwd Packets'),
    (7, 'flow_bytes_s', 'Flow Bytes/s'),
    (8, 'flow_packets_s', 'Flow Packets/s'),
    (9, 'fwd_packet_length_mean', 'Fwd Packet Length Mean'),
    (10, 'bwd_packet_length_mean', 'Bwd Packet Length Mean'),
    (11, 'flow_iat_mean', 'Flow IAT Mean'),
    (12, 'syn_flag_count', 'SYN Flag Count'),
    (13, 'ack_flag_count', 'ACK Flag Count'),
    (14, 'psh_flag_count', 'PSH Flag Count'),
    (15, 'average_packet_size', 'Average Packet Size'),
    (16, 'init_win_bytes_forward', 'Init_Win_bytes_forward'),
    (17, 'init_win_bytes_backward', 'Init_Win_bytes_backward'),
    (18, 'active_mean', 'Active Mean'),
    (19, 'idle_mean', 'Idle Mean')
) AS features(position, feature, header_name)
