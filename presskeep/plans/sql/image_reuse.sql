-- image_reuse: DuckDB statement of what the job returns, over the archive tables as views.
SELECT image, count(*) AS n_articles FROM stored_content WHERE image IS NOT NULL GROUP BY image HAVING count(*) >= 2
