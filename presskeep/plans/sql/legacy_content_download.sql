-- legacy_content_download: DuckDB statement of what the job returns, over the archive tables as views.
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
arts AS (
    SELECT r.category, r.article_no, r.movie, c.article_url,
           'html/' || r.category || '/' || r.article_no || '.html' AS html_path,
           'video/' || r.category || '/' || r.article_no || '.mp4' AS video_path
    FROM latest_records r JOIN categories c ON r.category = c.category
),
todo AS (
    SELECT * FROM arts WHERE html_path NOT IN (SELECT path FROM asset_files) AND video_path NOT IN (SELECT path FROM asset_files)
),
rows AS (
    SELECT category, article_no, 'html' AS kind, printf(article_url, category, article_no) AS url, html_path AS dst_path FROM todo
    UNION ALL
    SELECT category, article_no, 'video', movie, video_path FROM todo WHERE movie IS NOT NULL AND movie <> ''
)
SELECT category, article_no, kind, url, dst_path FROM rows
