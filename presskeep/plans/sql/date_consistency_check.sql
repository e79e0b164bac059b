-- date_consistency_check: DuckDB statement of what the job returns, over the archive tables as views.
SELECT article_no,
       CASE WHEN date_published IS NULL OR date_modified IS NULL THEN 'missing'
            WHEN try_strptime(date_published, '%Y-%m-%dT%H:%M:%S%z') IS NULL OR try_strptime(date_modified, '%Y-%m-%dT%H:%M:%S%z') IS NULL THEN 'unparsable'
            WHEN try_strptime(date_modified, '%Y-%m-%dT%H:%M:%S%z') < try_strptime(date_published, '%Y-%m-%dT%H:%M:%S%z') THEN 'modified_before_published' END AS issue
FROM stored_content
WHERE issue IS NOT NULL
