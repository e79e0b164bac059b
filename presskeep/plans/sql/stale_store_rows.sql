-- stale_store_rows: DuckDB statement of what the job returns, over the archive tables as views.
WITH listed AS (
    SELECT article_no, run_id, CASE WHEN regexp_matches(update_time, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(update_time, ' 	
' || chr(11) || chr(12)) AS BIGINT) END AS u FROM snapshot_items
)
SELECT m.article_no, m.update_time AS stored_update_time, max(l.u) AS newest_listed, count(DISTINCT l.run_id) AS n_newer_runs
FROM stored_metadata m JOIN listed l ON m.article_no = l.article_no
WHERE m.update_time IS NOT NULL AND l.u > m.update_time
GROUP BY m.article_no, m.update_time
