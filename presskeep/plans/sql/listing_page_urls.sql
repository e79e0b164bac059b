-- listing_page_urls: DuckDB statement of what the job returns, over the archive tables as views.
WITH page1 AS (
    SELECT * FROM listing_pages WHERE page = 1 AND http_status = 200
),
all_parsed AS (
    SELECT *,
           CASE WHEN json_type(j, '$.article_count') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.article_count')::BIGINT END AS ac,
           CASE WHEN json_type(j, '$.max_page') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.max_page')::BIGINT END AS mp,
           json_type(j, '$.max_page') IS NOT NULL AS has_mp,
           json_type(j, '$.item') AS item_type
    FROM (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(regexp_replace(body, '[\x00-\x1f]', ' ', 'g')) AND json_type((regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON) = 'OBJECT' THEN (regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON END AS j FROM page1)
),
parsed_pages AS (
    SELECT * FROM all_parsed WHERE mp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, page_key DESC) = 1
),
plan AS (
    SELECT p.run_id, p.category, c.category_id, c.listing_url, unnest(range(2, p.mp + 1))::INT AS page
    FROM parsed_pages p JOIN categories c ON p.category = c.category
    WHERE p.mp IS NOT NULL AND p.mp >= 2
)
SELECT run_id, category, page, printf(listing_url, category_id, printf('%04d', page)) AS url,
       EXISTS (SELECT 1 FROM listing_pages l WHERE l.run_id = plan.run_id AND l.page = plan.page AND l.http_status = 200) AS fetched
FROM plan
