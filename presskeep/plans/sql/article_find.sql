-- article_find: DuckDB statement of what the job returns, over the archive tables as views.
SELECT i.article_no, m.article_no IS NOT NULL AS found, m.short_title, m.update_time
FROM (SELECT DISTINCT article_no FROM snapshot_items) i LEFT JOIN stored_metadata m ON i.article_no = m.article_no
