-- half_stored_articles: DuckDB statement of what the job returns, over the archive tables as views.
SELECT article_no, TRUE AS in_metadata FROM stored_metadata WHERE article_no NOT IN (SELECT article_no FROM stored_content)
UNION ALL
SELECT article_no, FALSE AS in_metadata FROM stored_content WHERE article_no NOT IN (SELECT article_no FROM stored_metadata)
