-- ledger_stream_status: DuckDB statement of what the job returns, over the archive tables as views.
SELECT kind, status, date_trunc('hour', attempted_at) AS hour, count(*) AS n, sum(coalesce(n_bytes, 0))::BIGINT AS bytes
FROM asset_ledger GROUP BY ALL
