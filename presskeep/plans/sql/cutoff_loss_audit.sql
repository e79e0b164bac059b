-- cutoff_loss_audit: DuckDB statement of what the job returns, over the archive tables as views.
WITH latest_pages AS (
    SELECT * FROM listing_pages
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY fetched_at DESC, page_key DESC) = 1
),
parsed_pages AS (
    SELECT *,
           CASE WHEN json_type(j, '$.article_count') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.article_count')::BIGINT END AS ac,
           CASE WHEN json_type(j, '$.max_page') IN ('UBIGINT', 'BIGINT') THEN json_extract_string(j, '$.max_page')::BIGINT END AS mp,
           json_type(j, '$.max_page') IS NOT NULL AS has_mp,
           json_type(j, '$.item') AS item_type
    FROM (SELECT *, CASE WHEN body IS NOT NULL AND json_valid(regexp_replace(body, '[\x00-\x1f]', ' ', 'g')) AND json_type((regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON) = 'OBJECT' THEN (regexp_replace(body, '[\x00-\x1f]', ' ', 'g'))::JSON END AS j FROM latest_pages)
),
items AS (
    SELECT run_id, category, page, pos::INT AS pos, fetched_at, page_key,
           json_extract_string(j, '$.item[' || pos || '].article_no') AS article_no, json_extract_string(j, '$.item[' || pos || '].update_time') AS update_time, json_extract_string(j, '$.item[' || pos || '].category_id') AS category_id,
           json_extract_string(j, '$.item[' || pos || '].short_title') AS short_title, json_extract_string(j, '$.item[' || pos || '].movie') AS movie
    FROM (SELECT *, unnest(range(json_array_length(j, '$.item')::BIGINT)) AS pos
          FROM parsed_pages WHERE http_status = 200 AND j IS NOT NULL AND coalesce(ac <> 0, TRUE) AND item_type = 'ARRAY')
),
known AS (
    SELECT DISTINCT m.article_no FROM stored_metadata m JOIN stored_content c ON m.article_no = c.article_no
),
accepted_runs AS (
    SELECT p.run_id, p.mp AS max_page FROM parsed_pages p JOIN categories c ON p.category = c.category
    WHERE p.page = 1 AND p.http_status = 200 AND p.j IS NOT NULL AND coalesce(p.ac <> 0, TRUE)
      AND p.item_type = 'ARRAY' AND p.has_mp
),
run_items AS (
    SELECT i.*, i.article_no NOT IN (SELECT article_no FROM known) OR i.article_no IS NULL AS is_new
    FROM items i WHERE i.run_id IN (SELECT run_id FROM accepted_runs)
),
stops AS (SELECT run_id, min(page) AS stop_page FROM run_items WHERE NOT is_new GROUP BY run_id),
kept AS (
    SELECT r.*, (row_number() OVER (PARTITION BY r.run_id ORDER BY r.page, r.pos) - 1)::BIGINT AS seq
    FROM run_items r LEFT JOIN stops s ON r.run_id = s.run_id
    WHERE r.is_new AND (s.stop_page IS NULL OR r.page <= s.stop_page)
),
firsts AS (
    SELECT article_no, arg_min(category, (run_id, page, pos)) AS category, arg_min(run_id, (run_id, page, pos)) AS first_run_id
    FROM run_items WHERE article_no IS NOT NULL GROUP BY article_no
)
SELECT article_no, category, first_run_id FROM firsts
WHERE article_no NOT IN (SELECT article_no FROM known)
  AND article_no NOT IN (SELECT article_no FROM kept WHERE article_no IS NOT NULL)
