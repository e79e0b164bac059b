-- category_resolve: DuckDB statement of what the job returns, over the archive tables as views.
SELECT r.run_id, r.category, c.category_id, c.category_id IS NOT NULL AS known
FROM (SELECT DISTINCT run_id, category FROM listing_pages) r LEFT JOIN categories c ON r.category = c.category
