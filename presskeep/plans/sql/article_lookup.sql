-- article_lookup: DuckDB statement of what the job returns, over the archive tables as views.
SELECT i.article_no, m.article_no IS NOT NULL AS found, m.category_id, m.update_time, c.headline, c.text
FROM (SELECT DISTINCT article_no FROM snapshot_items) i
LEFT JOIN (stored_metadata m JOIN stored_content c ON m.article_no = c.article_no) ON i.article_no = m.article_no
