-- identical_headline_groups: DuckDB statement of what the job returns, over the archive tables as views.
WITH words AS (
    SELECT article_no, list_sort(list_distinct(list_filter(
        regexp_split_to_array(lower(headline), '[\s\x0b\x{85}\p{Z}]+'), lambda w: w <> ''))) AS ws
    FROM stored_content WHERE headline IS NOT NULL
)
SELECT article_no, min(article_no) OVER same AS group_id, count(*) OVER same AS size
FROM words WHERE len(ws) >= 3
WINDOW same AS (PARTITION BY ws) QUALIFY size >= 2
