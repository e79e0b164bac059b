-- metadata_cast: DuckDB statement of what the job returns, over the archive tables as views.
SELECT run_id, seq, article_no, CASE WHEN regexp_matches(category_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(category_id, ' 	
' || chr(11) || chr(12)) AS BIGINT) END AS category_id_n, CASE WHEN regexp_matches(update_time, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(update_time, ' 	
' || chr(11) || chr(12)) AS BIGINT) END AS update_time_n,
       CASE WHEN regexp_matches(category_id, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(category_id, ' 	
' || chr(11) || chr(12)) AS BIGINT) END IS NOT NULL AND CASE WHEN regexp_matches(update_time, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(trim(update_time, ' 	
' || chr(11) || chr(12)) AS BIGINT) END IS NOT NULL AS valid
FROM snapshot_items
