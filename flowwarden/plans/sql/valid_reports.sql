-- Reports whose body is valid JSON; `periods` lists a drift report's periods in either shape.
SELECT
    report_id, run_id, kind, written_at, doc,
    json_extract(doc, CASE json_type(doc) WHEN 'ARRAY' THEN '$' ELSE '$.periods' END)::JSON[] AS periods
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc FROM report_files)
WHERE doc IS NOT NULL
