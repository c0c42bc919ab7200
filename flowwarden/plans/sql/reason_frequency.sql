-- uses: routed_alerts as routed
WITH pieces AS (
    SELECT routing_decision, unnest(parts) AS piece, generate_subscripts(parts, 1) AS piece_no
    FROM (SELECT routing_decision, string_split(explanation, ' | ') AS parts FROM routed)
),
read AS (
    SELECT
        *,
        regexp_extract(
            piece, '^([^=]+)=(-?[0-9]+[.][0-9]) (increased|decreased) risk$', ['name', 'value', 'direction']
        ) AS part
    FROM pieces
)
SELECT
    routing_decision, part.name AS reason, part.direction AS direction, count(*) AS mentions,
    count(*) FILTER (piece_no = 1) AS first_mentions, avg(try_cast(part.value AS DOUBLE)) AS mean_value
FROM read
WHERE part.name <> ''
GROUP BY ALL
