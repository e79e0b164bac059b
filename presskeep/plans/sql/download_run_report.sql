-- download_run_report: DuckDB statement of what the job returns, over the archive tables as views.
SELECT run_id, kind, status, count(*) AS n,
       CASE WHEN status = 'failed' THEN list_sort(list(DISTINCT article_no)) END AS failed_ids
FROM asset_ledger GROUP BY run_id, kind, status
