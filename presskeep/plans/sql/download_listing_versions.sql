-- download_listing_versions: DuckDB statement of what the job returns, over the archive tables as views.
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
last_listed AS (
    SELECT article_no, fetched_at AS listed_at, arg_max(run_id, (page_key, pos)) AS run_id,
           arg_max({'u': update_time, 's': short_title}, (page_key, pos)) AS record
    FROM items WHERE article_no IS NOT NULL GROUP BY article_no, fetched_at
)
SELECT a.attempt_id, a.article_no, l.listed_at, l.run_id, l.record.u AS update_time, l.record.s AS short_title
FROM asset_ledger a ASOF LEFT JOIN last_listed l ON a.article_no = l.article_no AND a.attempted_at >= l.listed_at
