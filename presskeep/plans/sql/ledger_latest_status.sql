-- ledger_latest_status: DuckDB statement of what the job returns, over the archive tables as views.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY dst_path) AS n_attempts,
              count(*) FILTER (WHERE status = 'failed') OVER (PARTITION BY dst_path) AS n_failures
    FROM asset_ledger WHERE dst_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dst_path ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT dst_path, status, n_bytes, attempted_at, n_attempts FROM latest
