-- failed_downloads: DuckDB statement of what the job returns, over the archive tables as views.
SELECT run_id, kind, article_no, count(*) AS n_failed, last(error ORDER BY attempted_at, attempt_id) AS last_error
FROM asset_ledger WHERE status = 'failed' GROUP BY run_id, kind, article_no
