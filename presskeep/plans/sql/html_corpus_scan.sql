-- html_corpus_scan: DuckDB statement of what the job returns, over the archive tables as views.
WITH chosen AS (
    SELECT * FROM article_html WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, article_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
)
SELECT c.category, c.article_no, c.fetch_id, c.fetched_at, length(c.html)::BIGINT AS n_chars,
       (SELECT count(*) FROM article_html a WHERE a.category = c.category AND a.article_no = c.article_no) AS n_fetches
FROM chosen c
