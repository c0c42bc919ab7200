-- Raw flows with their features as the list `raw`, and as `x` with missing values null.
SELECT
    flow_id, flow_ts, received_ts, destination_port, raw_label, (raw_label IS DISTINCT FROM 'BENIGN')::INT AS label,
    [
        destination_port, flow_duration, total_fwd_packets, total_backward_packets, total_length_of_fwd_packets,
        total_length_of_bwd_packets, flow_bytes_s, flow_packets_s, fwd_packet_length_mean,
        bwd_packet_length_mean, flow_iat_mean, syn_flag_count, ack_flag_count, psh_flag_count,
        average_packet_size, init_win_bytes_forward, init_win_bytes_backward, active_mean, idle_mean
    ]::DOUBLE[] AS raw,
    [CASE WHEN isfinite(v) THEN v END FOR v IN raw] AS x
FROM flows
