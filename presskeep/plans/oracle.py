"""DuckDB statements of what the jobs return, used to test them.

Each ``sql/<job>.sql`` file is a query over the archive tables registered
as views under their own names.
"""

from __future__ import annotations

from importlib import resources


DOWNLOADED = """
WITH planned AS ({pending_assets})
SELECT p.*, CASE WHEN m.url IS NULL THEN 'failed' ELSE 'done' END AS status,
       octet_length(m.body) AS n_bytes, sha256(m.body) AS sha256
FROM planned p LEFT JOIN asset_mirror m ON m.url = p.url AND m.http_status = 200
"""

# An integer written as text, or null.
INTEGER = r"CASE WHEN regexp_matches({0}, '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST(regexp_replace({0}, '\s', '', 'g') AS BIGINT) END"

REFRESHED = """
WITH stale AS ({stale_store_rows}),
listed AS (
    SELECT *, """ + INTEGER.format("update_time") + """ AS updated FROM snapshot_items
    WHERE article_no IN (SELECT article_no FROM stale) AND article_no IN (SELECT article_no FROM stored_content)
),
newest AS (
    SELECT DISTINCT l.article_no, l.category, l.updated, """ + INTEGER.format("l.category_id") + """ AS category_id,
           printf(c.article_url, l.category, l.article_no) AS url
    FROM listed l LEFT JOIN categories c ON c.category = l.category WHERE l.updated IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY l.article_no ORDER BY l.updated DESC, l.run_id DESC, l.seq DESC) = 1
),
article_html AS (
    SELECT n.category, n.article_no, row_number() OVER () AS fetch_id, TIMESTAMP '2025-01-10' AS fetched_at, m.http_status,
           decode(m.body, 'replace') AS html
    FROM newest n JOIN asset_mirror m ON m.url = n.url WHERE m.http_status = 200 AND octet_length(m.body) > 0
),
extracted AS ({article_extract})
SELECT n.article_no, CASE WHEN n.category_id IS NULL THEN 'bad_metadata' WHEN e.status IS NULL THEN 'no_html'
                          WHEN e.status = 'ok' THEN 'refreshed' ELSE e.status END AS outcome,
       CASE WHEN outcome = 'refreshed' THEN n.updated ELSE m.update_time END AS update_time,
       CASE WHEN outcome = 'refreshed' THEN e.headline ELSE c.headline END AS headline,
       CASE WHEN outcome = 'refreshed' THEN e.date_modified ELSE c.date_modified END AS date_modified,
       CASE WHEN outcome = 'refreshed' THEN e.image ELSE c.image END AS image,
       CASE WHEN outcome = 'refreshed' THEN e.text ELSE c.text END AS text, outcome AS status
FROM newest n LEFT JOIN extracted e USING (category, article_no)
JOIN stored_metadata m ON m.article_no = n.article_no JOIN stored_content c ON c.article_no = n.article_no
"""

REPAIRED = """
WITH half AS ({half_stored_articles}),
listed AS (
    SELECT DISTINCT s.article_no, """ + INTEGER.format("s.category_id") + """ AS category_id,
           """ + INTEGER.format("s.update_time") + """ AS update_time
    FROM snapshot_items s JOIN ({metadata_merge}) r ON r.article_no = s.article_no AND r.run_id = s.run_id
    QUALIFY rank() OVER (PARTITION BY s.article_no ORDER BY s.seq DESC) = 1
),
article_html AS (SELECT * REPLACE ('' AS category) FROM main.article_html),
extracted AS ({article_extract}),
outcomes AS (
    SELECT h.article_no, CASE WHEN in_metadata THEN 'content' ELSE 'metadata' END AS missing,
           CASE WHEN in_metadata AND e.status IS NULL THEN 'no_html' WHEN in_metadata AND e.status <> 'ok' THEN e.status
                WHEN NOT in_metadata AND l.article_no IS NULL THEN 'not_listed'
                WHEN NOT in_metadata AND (l.category_id IS NULL OR l.update_time IS NULL) THEN 'bad_metadata'
                ELSE 'repaired' END AS status,
           CASE WHEN in_metadata THEN m.category_id ELSE l.category_id END AS category_id,
           CASE WHEN in_metadata THEN m.update_time ELSE l.update_time END AS update_time,
           CASE WHEN in_metadata THEN e.headline ELSE c.headline END AS headline,
           CASE WHEN in_metadata THEN e.text ELSE c.text END AS text
    FROM half h LEFT JOIN extracted e ON e.article_no = h.article_no LEFT JOIN listed l ON l.article_no = h.article_no
    LEFT JOIN stored_metadata m ON m.article_no = h.article_no LEFT JOIN stored_content c ON c.article_no = h.article_no
)
SELECT article_no, missing, status, CASE WHEN status = 'repaired' THEN category_id END AS category_id,
       CASE WHEN status = 'repaired' THEN update_time END AS update_time,
       CASE WHEN status = 'repaired' THEN headline END AS headline, CASE WHEN status = 'repaired' THEN text END AS text
FROM outcomes
"""

COMPARED = """
WITH named AS (
    SELECT category_id, any_value(category) AS category, any_value(article_url) AS article_url FROM categories
    GROUP BY category_id HAVING count(*) = 1
),
stored AS (
    SELECT c.*, CASE WHEN n.category_id IS NOT NULL THEN printf(n.article_url, n.category, c.article_no) END AS page_url
    FROM stored_content c JOIN stored_metadata m ON m.article_no = c.article_no LEFT JOIN named n ON n.category_id = m.category_id
),
article_html AS (
    SELECT '' AS category, s.article_no, row_number() OVER () AS fetch_id, TIMESTAMP '2025-01-10' AS fetched_at, m.http_status,
           decode(m.body, 'replace') AS html
    FROM stored s JOIN asset_mirror m ON m.url = s.page_url WHERE m.http_status = 200 AND octet_length(m.body) > 0
),
extracted AS ({article_extract})
SELECT s.article_no, CASE WHEN s.page_url IS NULL THEN 'no_category' WHEN m.url IS NULL OR m.http_status = 404 THEN 'gone'
                          WHEN e.status IS NULL THEN 'unavailable' ELSE e.status END AS status,
       CASE WHEN e.status = 'ok' THEN e.headline IS DISTINCT FROM s.headline END AS headline_changed,
       CASE WHEN e.status = 'ok' THEN e.text IS DISTINCT FROM s.text END AS text_changed,
       CASE WHEN e.status = 'ok' THEN e.image IS DISTINCT FROM s.image END AS image_changed,
       CASE WHEN e.status = 'ok' THEN e.date_modified IS DISTINCT FROM s.date_modified END AS modified_changed
FROM stored s LEFT JOIN asset_mirror m ON m.url = s.page_url LEFT JOIN extracted e ON e.article_no = s.article_no
"""

RECOVERED = """
WITH lost AS ({cutoff_loss_audit}),
crawled AS ({full_listing_crawl}),
items AS ({listing_flatten}),
newest AS (
    SELECT i.article_no, i.category, """ + INTEGER.format("i.category_id") + """ AS category_id,
           """ + INTEGER.format("i.update_time") + """ AS update_time, printf(c.article_url, i.category, i.article_no) AS url
    FROM items i JOIN categories c ON c.category = i.category
    WHERE i.article_no IN (SELECT article_no FROM lost) AND i.run_id IN (SELECT run_id FROM crawled)
    QUALIFY row_number() OVER (PARTITION BY i.article_no ORDER BY substr(i.run_id, instr(i.run_id, '_') + 1) DESC, i.run_id DESC,
                                                                  i.page DESC, i.pos DESC) = 1
),
article_html AS (
    SELECT n.category, n.article_no, row_number() OVER () AS fetch_id, TIMESTAMP '2025-01-10' AS fetched_at, m.http_status,
           decode(m.body, 'replace') AS html
    FROM newest n JOIN asset_mirror m ON m.url = n.url WHERE m.http_status = 200 AND octet_length(m.body) > 0
),
extracted AS ({article_extract}),
outcomes AS (
    SELECT n.*, e.headline, e.date_published, e.image, e.text,
           CASE WHEN n.category_id IS NULL OR n.update_time IS NULL THEN 'bad_metadata' WHEN e.status IS NULL THEN 'no_html'
                WHEN e.status = 'ok' THEN 'recovered' ELSE e.status END AS status
    FROM newest n LEFT JOIN extracted e ON e.article_no = n.article_no
)
SELECT article_no, category, status, CASE WHEN status = 'recovered' THEN category_id END AS category_id,
       CASE WHEN status = 'recovered' THEN update_time END AS update_time, CASE WHEN status = 'recovered' THEN headline END AS headline,
       CASE WHEN status = 'recovered' THEN date_published END AS date_published, CASE WHEN status = 'recovered' THEN image END AS image,
       CASE WHEN status = 'recovered' THEN text END AS text
FROM outcomes
"""


def oracle_queries() -> dict[str, str]:
    folder = resources.files("presskeep.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    # Statements about one job's result, or about the same job over other pages.
    return out | {
        "download_pending_assets": DOWNLOADED.format(**out),
        "refresh_stale_articles": REFRESHED.format(**out),
        "repair_half_stored": REPAIRED.format(**out),
        "store_site_comparison": COMPARED.format(**out),
        "recover_lost_articles": RECOVERED.format(**out),
    }
