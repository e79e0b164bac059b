-- asset_coverage: DuckDB statement of what the job returns, over the archive tables as views.
WITH present AS (SELECT DISTINCT path FROM asset_files WHERE n_bytes > 0),
arts AS (
    SELECT m.article_no, m.category_id FROM stored_metadata m
    WHERE m.category_id IS NOT NULL AND m.article_no IN (SELECT article_no FROM stored_content)
),
on_disk AS (
    SELECT DISTINCT article_no, kind FROM asset_ledger WHERE status = 'done' AND dst_path IN (SELECT path FROM present)
)
SELECT a.category_id, count(*) AS n_articles,
       count(*) FILTER (WHERE (a.article_no, 'html') IN (SELECT (article_no, kind) FROM on_disk)) AS n_html,
       count(*) FILTER (WHERE (a.article_no, 'image') IN (SELECT (article_no, kind) FROM on_disk)) AS n_image,
       count(*) FILTER (WHERE (a.article_no, 'video') IN (SELECT (article_no, kind) FROM on_disk)) AS n_video
FROM arts a GROUP BY a.category_id
