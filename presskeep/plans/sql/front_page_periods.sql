-- front_page_periods: DuckDB statement of what the job returns, over the archive tables as views.
WITH latest_pages AS (
    SELECT * FROM listing_pages WHERE page = 1
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, page_key DESC) = 1
),
parsed_pages AS (
    SELECT *,
           CASE WHEN json_type(j, '$.article_count') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.article_count')::BIGINT END AS ac,
           CASE WHEN json_type(j, '$.max_page') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.max_page')::BIGINT END AS mp,
           json_type(j, '$.max_page') IS NOT NULL AS has_mp,
           json_type(j, '$.item') AS item_type
    FROM (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(regexp_replace(body, '[\x00-\x1f]', ' ', 'g')) AND json_type((regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON) = 'OBJECT' THEN (regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON END AS j FROM latest_pages)
),
usable_pages AS (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY fetched_at, run_id) AS n FROM parsed_pages WHERE http_status = 200 AND j IS NOT NULL AND coalesce(ac <> 0, TRUE) AND item_type = 'ARRAY'
),
listed AS (
    SELECT DISTINCT category, run_id, fetched_at, n, json_extract_string(j, '$.item[' || pos || '].article_no') AS article_no
    FROM (SELECT *, unnest(range(json_array_length(j, '$.item')::BIGINT)) AS pos FROM usable_pages)
),
marked AS (
    SELECT *, coalesce(n - lag(n) OVER w <> 1, TRUE)::INT AS begins FROM listed WHERE article_no IS NOT NULL
    WINDOW w AS (PARTITION BY category, article_no ORDER BY n)
),
periods AS (SELECT *, sum(begins) OVER (PARTITION BY category, article_no ORDER BY n) AS period FROM marked)
SELECT category, article_no, arg_min(run_id, n) AS first_run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_runs
FROM periods GROUP BY category, article_no, period
