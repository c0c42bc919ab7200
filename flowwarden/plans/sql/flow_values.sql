-- uses: flow_features, feature_list
-- One row per raw flow and feature.
SELECT flow_ts, feature, raw[position] AS raw_value, x[position] AS value FROM flow_features, feature_list
