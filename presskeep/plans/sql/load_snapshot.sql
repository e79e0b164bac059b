-- load_snapshot: DuckDB statement of what the job returns, over the archive tables as views.
WITH records AS (
    SELECT run_id, article_no, seq, last_seq, r.category, r.category_id, r.update_time, r.movie, r.short_title, r.extra_json
    FROM (SELECT run_id, article_no, min(seq) AS seq, max(seq) AS last_seq,
                 arg_max({'category': category, 'category_id': category_id, 'update_time': update_time, 'movie': movie,
                          'short_title': short_title, 'extra_json': extra_json}, seq) AS r
          FROM snapshot_items GROUP BY run_id, article_no)
)
SELECT run_id, category, seq, article_no, category_id, update_time, movie, short_title, extra_json FROM records
