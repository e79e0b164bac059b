-- video_manifest: DuckDB statement of what the job returns, over the archive tables as views.
WITH records AS (
    SELECT run_id, article_no, seq, last_seq, r.category, r.category_id, r.update_time, r.movie, r.short_title, r.extra_json
    FROM (SELECT run_id, article_no, min(seq) AS seq, max(seq) AS last_seq,
                 arg_max({'category': category, 'category_id': category_id, 'update_time': update_time, 'movie': movie,
                          'short_title': short_title, 'extra_json': extra_json}, seq) AS r
          FROM snapshot_items GROUP BY run_id, article_no)
),
latest_records AS (
    SELECT category, article_no, arg_max({'movie': movie}, run_id).movie AS movie FROM records GROUP BY category, article_no
),
video_plan AS (
    SELECT category, article_no, nullif(movie, '') AS url FROM latest_records
)
SELECT category, article_no, url, CASE WHEN url IS NOT NULL THEN 'video/' || category || '/' || regexp_extract(url, '[^/]*$') END AS dst_path,
       CASE WHEN url IS NULL THEN 'no_url' ELSE 'planned' END AS status
FROM video_plan
