-- daily_category_counts: DuckDB statement of what the job returns, over the archive tables as views.
WITH published AS (
    SELECT m.article_no, m.category_id, c.date_published, c.headline, c.stored_at, try_strptime(c.date_published, '%Y-%m-%dT%H:%M:%S%z') AS ts
    FROM stored_metadata m JOIN stored_content c ON m.article_no = c.article_no
    WHERE m.category_id IS NOT NULL AND try_strptime(c.date_published, '%Y-%m-%dT%H:%M:%S%z') IS NOT NULL
)
SELECT category_id, CAST(substr(date_published, 1, 10) AS DATE) AS day, count(*) AS n FROM published GROUP BY ALL
