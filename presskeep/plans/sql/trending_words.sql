-- trending_words: DuckDB statement of what the job returns, over the archive tables as views.
WITH words AS (
    SELECT DISTINCT article_no, date_trunc('week', CAST(date_published[1:10] AS DATE))::DATE AS week,
        unnest(regexp_split_to_array(lower(headline), '[^\p{L}\p{Nd}]+')) AS word
    FROM stored_content
    WHERE headline IS NOT NULL AND article_no IN (SELECT article_no FROM stored_metadata)
      AND regexp_matches(date_published, '^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d(:?\d\d)?)$')
      AND TRY_CAST(date_published[1:16] AS TIMESTAMP) IS NOT NULL
),
counts AS (SELECT week, word, count(*) AS n FROM words WHERE word <> '' GROUP BY week, word),
gains AS (
    SELECT c.week, c.word, c.n, coalesce(b.n, 0) AS n_before
    FROM counts c LEFT JOIN counts b ON b.word = c.word AND b.week = c.week - 7
)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY n - n_before DESC, word) AS rank, word, n, n_before
FROM gains WHERE n > n_before QUALIFY rank <= 10
