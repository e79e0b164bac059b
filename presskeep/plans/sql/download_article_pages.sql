-- download_article_pages: DuckDB statement of what the job returns, over the archive tables as views.
WITH present AS (SELECT DISTINCT path FROM asset_files WHERE n_bytes > 0)
SELECT s.category, s.article_no, printf(c.article_url, s.category, s.article_no) AS url,
       'html/' || s.category || '/' || s.article_no || '.html' AS dst_path,
       CASE WHEN 'html/' || s.category || '/' || s.article_no || '.html' IN (SELECT path FROM present) THEN 'exists' ELSE 'fetch' END AS action
FROM (SELECT DISTINCT category, article_no FROM snapshot_items) s JOIN categories c ON s.category = c.category
