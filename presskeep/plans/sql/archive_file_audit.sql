-- archive_file_audit: DuckDB statement of what the job returns, over the archive tables as views.
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY dst_path) AS n_attempts,
              count(*) FILTER (WHERE status = 'failed') OVER (PARTITION BY dst_path) AS n_failures
    FROM asset_ledger WHERE dst_path IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY dst_path ORDER BY attempted_at DESC, attempt_id DESC) = 1
)
SELECT path, CASE WHEN starts_with(regexp_extract(path, '[^/]*$'), '.') THEN 'temporary' WHEN n_bytes = 0 THEN 'zero_bytes'
                  WHEN path NOT IN (SELECT dst_path FROM asset_ledger WHERE status = 'done' AND dst_path IS NOT NULL) THEN 'no_record' END AS issue
FROM asset_files WHERE issue IS NOT NULL
UNION ALL
SELECT dst_path, 'missing_file' FROM latest WHERE status = 'done' AND dst_path NOT IN (SELECT path FROM asset_files)
