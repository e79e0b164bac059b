-- download_article_videos: DuckDB statement of what the job returns, over the archive tables as views.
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
),
plan AS (
    SELECT category, article_no, url, CASE WHEN url IS NOT NULL THEN 'video/' || category || '/' || regexp_extract(url, '[^/]*$') END AS dst_path
    FROM video_plan
),
present AS (SELECT DISTINCT path FROM asset_files WHERE n_bytes > 0),
flagged AS (
    SELECT *, url IS NOT NULL AND (regexp_extract(url, '[^/]*$') = '' OR dst_path IN (SELECT path FROM present)) AS is_present FROM plan
),
winners AS (SELECT dst_path, min(article_no) AS w FROM flagged WHERE url IS NOT NULL AND NOT is_present GROUP BY dst_path)
SELECT f.category, f.article_no, f.url, f.dst_path,
       CASE WHEN f.url IS NULL THEN 'no_url' WHEN f.is_present THEN 'exists'
            WHEN f.article_no = w.w THEN 'fetch' ELSE 'duplicate' END AS action
FROM flagged f LEFT JOIN winners w ON f.dst_path = w.dst_path
