-- html_manifest: DuckDB statement of what the job returns, over the archive tables as views.
SELECT s.category, s.article_no, printf(c.article_url, s.category, s.article_no) AS url,
       'html/' || s.category || '/' || s.article_no || '.html' AS dst_path
FROM (SELECT DISTINCT category, article_no FROM snapshot_items) s JOIN categories c ON s.category = c.category
