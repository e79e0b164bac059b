-- overlapping_crawls: DuckDB statement of what the job returns, over the archive tables as views.
WITH runs AS (SELECT run_id, min(fetched_at) AS s, max(fetched_at) AS e FROM listing_pages GROUP BY run_id)
SELECT a.run_id AS run_a, b.run_id AS run_b, greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM runs a JOIN runs b ON a.run_id < b.run_id AND a.s <= b.e AND b.s <= a.e
