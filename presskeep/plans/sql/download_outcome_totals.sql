-- download_outcome_totals: DuckDB statement of what the job returns, over the archive tables as views.
SELECT grouping(host) = 1 AS all_hosts, grouping(kind) = 1 AS all_kinds, grouping(status) = 1 AS all_statuses, host, kind, status,
       count(*) AS n, count(DISTINCT article_no) AS n_articles, coalesce(sum(n_bytes), 0)::BIGINT AS bytes
FROM (SELECT *, CASE WHEN url LIKE '%://%' THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host FROM asset_ledger)
GROUP BY CUBE (host, kind, status)
