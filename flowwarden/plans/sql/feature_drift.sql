-- uses: flow_values, sample_features
WITH baseline AS (SELECT feature, x[position] AS value FROM sample_features, feature_list),
cuts AS (
    SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS cuts
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM baseline GROUP BY feature)
),
bins AS (SELECT feature, cuts, unnest(range(len(cuts) + 1)) AS bin FROM cuts),
expected AS (
    SELECT feature, bin, greatest(avg((len([c FOR c IN cuts IF c < value]) = bin)::INT), 0.0001) AS e
    FROM baseline JOIN bins USING (feature)
    GROUP BY ALL
),
actual AS (
    SELECT
        date_trunc('week', flow_ts)::DATE AS week_start, feature, bin, count(value) AS finite_values,
        greatest(avg((len([c FOR c IN cuts IF c < value]) = bin)::INT) FILTER (value IS NOT NULL), 0.0001) AS a
    FROM flow_values LEFT JOIN bins USING (feature)
    WHERE flow_ts IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, feature, finite_values, sum((a - e) * ln(a / e)) FILTER (finite_values > 0) AS psi
FROM actual LEFT JOIN expected USING (feature, bin)
GROUP BY ALL
