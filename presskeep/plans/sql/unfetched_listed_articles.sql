-- unfetched_listed_articles: DuckDB statement of what the job returns, over the archive tables as views.
WITH parsed_pages AS (
    SELECT *,
           CASE WHEN json_type(j, '$.article_count') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.article_count')::BIGINT END AS ac,
           CASE WHEN json_type(j, '$.max_page') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.max_page')::BIGINT END AS mp,
           json_type(j, '$.max_page') IS NOT NULL AS has_mp,
           json_type(j, '$.item') AS item_type
    FROM (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(regexp_replace(body, '[\x00-\x1f]', ' ', 'g')) AND json_type((regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON) = 'OBJECT' THEN (regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON END AS j FROM listing_pages)
),
usable_pages AS (
    SELECT * FROM parsed_pages WHERE http_status = 200 AND j IS NOT NULL AND coalesce(ac <> 0, TRUE) AND item_type = 'ARRAY'
),
items AS (
    SELECT run_id, category, page, pos, fetched_at, page_key, json_extract_string(j, '$.item[' || pos || '].article_no') AS article_no,
           json_extract_string(j, '$.item[' || pos || '].update_time') AS update_time,
           json_extract_string(j, '$.item[' || pos || '].short_title') AS short_title
    FROM (SELECT *, unnest(range(json_array_length(j, '$.item')::BIGINT)) AS pos FROM usable_pages)
),
listed AS (
    SELECT article_no, arg_min(category, (fetched_at, page_key)) AS category, min(fetched_at) AS first_seen_at
    FROM items WHERE article_no IS NOT NULL GROUP BY article_no
),
fetched AS (
    SELECT article_no, min(fetched_at) AS first_fetched_at FROM article_html WHERE http_status = 200 AND html IS NOT NULL GROUP BY article_no
),
latest AS (SELECT max(t) AS t FROM (SELECT max(fetched_at) AS t FROM listing_pages UNION ALL SELECT max(fetched_at) FROM article_html))
SELECT l.article_no, l.category, l.first_seen_at, f.first_fetched_at
FROM listed l LEFT JOIN fetched f ON f.article_no = l.article_no CROSS JOIN latest
WHERE coalesce(f.first_fetched_at > l.first_seen_at + INTERVAL 24 HOURS, TRUE) AND l.first_seen_at + INTERVAL 24 HOURS < latest.t
