-- host_download_volume: DuckDB statement of what the job returns, over the archive tables as views.
SELECT lower(regexp_extract(url, '://([^/?#:]*)', 1)) AS host, CAST(timezone('UTC', attempted_at) AS DATE) AS day,
       count(*) FILTER (WHERE status = 'done') AS n_done, count(*) FILTER (WHERE status = 'failed') AS n_failed,
       coalesce(sum(n_bytes) FILTER (WHERE status = 'done'), 0)::BIGINT AS bytes
FROM asset_ledger WHERE url IS NOT NULL GROUP BY ALL
