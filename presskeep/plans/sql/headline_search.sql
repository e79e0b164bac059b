-- headline_search: DuckDB statement of what the job returns, over the archive tables as views.
SELECT article_no, headline FROM stored_content WHERE headline IS NOT NULL AND contains(lower(headline), 'council')
