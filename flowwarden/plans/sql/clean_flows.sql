-- uses: flow_features, feature_list
WITH medians AS (
    SELECT list(middle ORDER BY position) AS middles
    FROM (
        SELECT position, median(x[position]) FILTER (isfinite(x[position])) AS middle
        FROM flow_features, feature_list
        GROUP BY position
    )
),
filled AS (
    SELECT * REPLACE ([CASE WHEN isfinite(x[i]) THEN x[i] ELSE middles[i] END FOR i IN range(1, 20)] AS x)
    FROM flow_features, medians
)
SELECT
    min(flow_id) AS flow_id,
    x[1] AS destination_port, x[2] AS flow_duration, x[3] AS total_fwd_packets, x[4] AS total_backward_packets,
    x[5] AS total_length_of_fwd_packets, x[6] AS total_length_of_bwd_packets, x[7] AS flow_bytes_s,
    x[8] AS flow_packets_s, x[9] AS fwd_packet_length_mean, x[10] AS bwd_packet_length_mean,
    x[11] AS flow_iat_mean, x[12] AS syn_flag_count, x[13] AS ack_flag_count, x[14] AS psh_flag_count,
    x[15] AS average_packet_size, x[16] AS init_win_bytes_forward, x[17] AS init_win_bytes_backward,
    x[18] AS active_mean, x[19] AS idle_mean,
    label, count(*) AS copies
FROM filled
GROUP BY x, label
