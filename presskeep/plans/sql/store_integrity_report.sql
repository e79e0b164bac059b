-- store_integrity_report: DuckDB statement of what the job returns, over the archive tables as views.
SELECT (SELECT count(*) FROM stored_metadata) AS n_metadata,
       (SELECT count(*) FROM stored_content) AS n_content,
       (SELECT count(*) FROM stored_metadata m JOIN stored_content c USING (article_no)) AS n_complete,
       (SELECT count(*) FROM stored_metadata WHERE article_no NOT IN (SELECT article_no FROM stored_content)) AS n_metadata_only,
       (SELECT count(*) FROM stored_content WHERE article_no NOT IN (SELECT article_no FROM stored_metadata)) AS n_content_only,
       (SELECT count(*) FROM stored_content WHERE headline IS NULL) AS n_null_headline,
       (SELECT count(*) FROM stored_metadata WHERE update_time IS NULL) AS n_null_update_time
