-- listing_health_report: DuckDB statement of what the job returns, over the archive tables as views.
WITH parsed_pages AS (
    SELECT *,
           CASE WHEN json_type(j, '$.article_count') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.article_count')::BIGINT END AS ac,
           CASE WHEN json_type(j, '$.max_page') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.max_page')::BIGINT END AS mp,
           json_type(j, '$.max_page') IS NOT NULL AS has_mp,
           json_type(j, '$.item') AS item_type
    FROM (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(regexp_replace(body, '[\x00-\x1f]', ' ', 'g')) AND json_type((regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON) = 'OBJECT' THEN (regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON END AS j FROM listing_pages)
),
scan AS (
    SELECT *, CASE WHEN http_status <> 200 THEN 'http_error' WHEN j IS NULL THEN 'bad_json'
                   WHEN coalesce(ac = 0, FALSE) OR item_type IS NULL THEN 'empty'
                   WHEN page = 1 AND NOT has_mp THEN 'malformed' ELSE 'ok' END AS status,
              min(fetched_at) OVER (PARTITION BY run_id) AS run_start
    FROM parsed_pages
)
SELECT category, CAST(timezone('UTC', fetched_at) AS DATE) AS day, count(*) AS n_pages,
       count(*) FILTER (WHERE status = 'ok') AS n_ok, count(*) FILTER (WHERE status = 'empty') AS n_empty,
       count(*) FILTER (WHERE status = 'malformed') AS n_malformed, count(*) FILTER (WHERE status = 'bad_json') AS n_bad_json,
       count(*) FILTER (WHERE status = 'http_error') AS n_http_error,
       count(*) FILTER (WHERE fetched_at > run_start + INTERVAL 1 HOUR) AS n_late
FROM scan GROUP BY ALL
