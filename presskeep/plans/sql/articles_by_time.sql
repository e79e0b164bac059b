-- articles_by_time: DuckDB statement of what the job returns, over the archive tables as views.
SELECT m.category_id, row_number() OVER (PARTITION BY m.category_id ORDER BY m.update_time DESC, m.article_no DESC)::INT AS rank,
       m.article_no, m.update_time, c.headline
FROM stored_metadata m JOIN stored_content c ON c.article_no = m.article_no
WHERE m.category_id IS NOT NULL AND m.update_time >= 20240301000000 AND m.update_time < 20240401000000
