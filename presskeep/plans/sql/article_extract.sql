-- article_extract: DuckDB statement of what the job returns, over the archive tables as views.
WITH chosen AS (
    SELECT * FROM article_html WHERE http_status = 200 AND html IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY category, article_no ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
heads AS (SELECT category, article_no, fetch_id, fetched_at, CASE WHEN regexp_matches(html, '(?i)<head(?:\s[^>]*)?>') THEN regexp_extract(html, '(?is)<head(?:\s[^>]*)?>(.*?)(?:</head\s*>|<body(?:\s[^>]*)?>|$)', 1) ELSE regexp_extract(html, '(?is)^(.*?)(?:<body(?:\s[^>]*)?>|$)', 1) END AS head FROM chosen),
scripts AS (SELECT category, article_no, fetch_id, fetched_at, list_filter(regexp_extract_all(head, '(?is)<!--.*?-->|<script(?:\s[^>]*)?>(.*?)</script\s*>', 1), lambda x: length(x) > 0) AS s FROM heads),
blocks AS (
    SELECT category, article_no, fetch_id, fetched_at, i::INT AS block_pos, s[i + 1] AS b
    FROM (SELECT *, unnest(range(len(s))) AS i FROM scripts)
),
parsed_blocks AS (
    SELECT *,
           CASE WHEN json_valid(regexp_replace(b, '[\x00-\x1f]', ' ', 'g')) AND json_type((regexp_replace(b, '[\x00-\x1f]', ' ', 'g'))::JSON) = 'OBJECT' THEN (regexp_replace(b, '[\x00-\x1f]', ' ', 'g'))::JSON END AS js,
           CASE WHEN json_valid(replace(replace(replace(b, chr(10), '\n'), chr(13), '\r'), chr(9), '\t')) THEN (replace(replace(replace(b, chr(10), '\n'), chr(13), '\r'), chr(9), '\t'))::JSON ELSE (regexp_replace(b, '[\x00-\x1f]', ' ', 'g'))::JSON END AS jv_raw
    FROM blocks
),
typed_blocks AS (
    SELECT category, article_no, fetch_id, fetched_at, block_pos, js IS NOT NULL AS is_object,
           CASE WHEN json_type(js, '$."@type"') = 'VARCHAR' THEN json_extract_string(js, '$."@type"') END AS type,
           CASE WHEN js IS NOT NULL THEN jv_raw END AS jv
    FROM parsed_blocks
),
first_article AS (
    SELECT * FROM typed_blocks WHERE is_object AND type = 'NewsArticle'
    QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY block_pos) = 1
),
article_counts AS (
    SELECT fetch_id, count(*)::INT AS n_article_blocks FROM typed_blocks
    WHERE is_object AND type = 'NewsArticle' GROUP BY fetch_id
),
extracted AS (
    SELECT u.category, u.article_no, u.fetch_id, u.fetched_at,
           CASE WHEN f.fetch_id IS NULL THEN 'no_article'
                WHEN json_type(f.jv, '$.headline') IS NULL OR json_type(f.jv, '$.datePublished') IS NULL
                  OR json_type(f.jv, '$.dateModified') IS NULL OR json_type(f.jv, '$.description') IS NULL
                  OR coalesce(json_type(f.jv, '$.image'), '') <> 'OBJECT' OR json_type(f.jv, '$.image.url') IS NULL
                THEN 'bad_article' ELSE 'ok' END AS status,
           json_extract_string(f.jv, '$.headline') AS f_headline,
           json_extract_string(f.jv, '$.datePublished') AS f_date_published,
           json_extract_string(f.jv, '$.dateModified') AS f_date_modified,
           json_extract_string(f.jv, '$.image.url') AS f_image,
           CASE WHEN json_type(f.jv, '$.image.url') = 'VARCHAR' THEN json_extract_string(f.jv, '$.image.url') END AS first_image_url,
           json_extract_string(f.jv, '$.description') AS f_text,
           coalesce(ac.n_article_blocks, 0) AS n_article_blocks
    FROM chosen u LEFT JOIN first_article f ON u.fetch_id = f.fetch_id
    LEFT JOIN article_counts ac ON u.fetch_id = ac.fetch_id
),
articles AS (
    SELECT category, article_no, fetch_id, fetched_at, status, n_article_blocks, f_headline AS first_headline,
           first_image_url,
           CASE WHEN status = 'ok' THEN f_headline END AS headline,
           CASE WHEN status = 'ok' THEN f_date_published END AS date_published,
           CASE WHEN status = 'ok' THEN f_date_modified END AS date_modified,
           CASE WHEN status = 'ok' THEN f_image END AS image,
           CASE WHEN status = 'ok' THEN f_text END AS text
    FROM extracted
)
SELECT category, article_no, status, headline, date_published, date_modified, image, text FROM articles
