-- article_search: DuckDB statement of what the job returns, over the archive tables as views.
WITH texts AS (
    SELECT c.article_no AS id, coalesce(headline, '') || ' ' || coalesce(text, '') AS t
    FROM stored_content c JOIN stored_metadata m ON m.article_no = c.article_no
    UNION ALL SELECT '?' || s, s FROM (VALUES ('Council vote'), ('museum'), ('予算案')) v(s)
),
terms AS (
    SELECT id, unnest(flatten(list_transform(list_filter(string_split_regex(lower(t), '[^\p{L}\p{Nd}]+'), lambda p: p <> ''), lambda p:
        CASE WHEN length(p) >= 2 AND regexp_matches(p, '[\p{Han}\p{Hiragana}\p{Katakana}]')
             THEN list_transform(range(1, length(p)), lambda i: substr(p, i, 2)) ELSE [p] END))) AS term
    FROM texts
),
counts AS (SELECT id AS article_no, term, count(*) AS f FROM terms WHERE id NOT LIKE '?%' GROUP BY ALL),
lengths AS (SELECT article_no, sum(f) AS l FROM counts GROUP BY article_no),
held AS (SELECT term, count(*) AS n FROM counts GROUP BY term),
totals AS (SELECT count(*) AS n, (SELECT sum(f) FROM counts) / count(*) AS a FROM texts WHERE id NOT LIKE '?%')
SELECT s.search, c.article_no, sum(ln(1 + (t.n - h.n + 0.5) / (h.n + 0.5)) * 2.2 * c.f / (c.f + 0.3 + 0.9 * l.l / t.a)) AS score
FROM (SELECT DISTINCT substr(id, 2) AS search, term FROM terms WHERE id LIKE '?%') s
JOIN held h ON h.term = s.term JOIN counts c ON c.term = s.term JOIN lengths l ON l.article_no = c.article_no CROSS JOIN totals t
GROUP BY s.search, c.article_no
