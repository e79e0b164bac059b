-- metadata_merge: DuckDB statement of what the job returns, over the archive tables as views.
WITH records AS (
    SELECT run_id, article_no, seq, last_seq, r.category, r.category_id, r.update_time, r.movie, r.short_title, r.extra_json
    FROM (SELECT run_id, article_no, min(seq) AS seq, max(seq) AS last_seq,
                 arg_max({'category': category, 'category_id': category_id, 'update_time': update_time, 'movie': movie,
                          'short_title': short_title, 'extra_json': extra_json}, seq) AS r
          FROM snapshot_items GROUP BY run_id, article_no)
),
ordered AS (
    SELECT *, CASE WHEN strpos(run_id, '_') > 0 THEN substr(run_id, strpos(run_id, '_') + 1) ELSE '' END AS run_time
    FROM records
)
SELECT article_no, r.run_id, r.category, r.update_time, r.short_title, r.movie
FROM (SELECT article_no, arg_max({'run_id': run_id, 'category': category, 'update_time': update_time,
                                  'short_title': short_title, 'movie': movie}, (run_time, run_id)) AS r
      FROM ordered GROUP BY article_no)
