-- asset_path_collisions: DuckDB statement of what the job returns, over the archive tables as views.
SELECT dst_path, count(DISTINCT url) AS n_urls, list_sort(list(DISTINCT url)) AS urls, count(DISTINCT article_no) AS n_articles
FROM asset_ledger WHERE url IS NOT NULL AND dst_path IS NOT NULL GROUP BY dst_path HAVING count(DISTINCT url) >= 2
