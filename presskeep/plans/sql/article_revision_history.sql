-- article_revision_history: DuckDB statement of what the job returns, over the archive tables as views.
SELECT article_no, u AS update_time, min(run_id) AS first_run_id, count(*) AS n_rows
FROM (SELECT article_no, run_id, CASE WHEN regexp_matches(update_time, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(update_time, ' 	
' || chr(11) || chr(12)) AS BIGINT) END AS u FROM snapshot_items) WHERE u IS NOT NULL
GROUP BY article_no, u
