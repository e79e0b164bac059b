-- cross_category_articles: DuckDB statement of what the job returns, over the archive tables as views.
SELECT article_no, list_sort(list(DISTINCT category)) AS categories, count(*) AS n_fetches
FROM article_html GROUP BY article_no HAVING count(DISTINCT category) >= 2
