-- article_json_export: DuckDB statement of what the job returns, over the archive tables as views.
SELECT m.article_no, json_object(
    'metadata', json_object('article_no', m.article_no, 'category_id', m.category_id, 'update_time', m.update_time,
        'geo_flg', m.geo_flg, 'img_update_time', m.img_update_time, 'img_view_flag', m.img_view_flag,
        'movie', m.movie, 'movie_android', m.movie_android, 'notable_news_flg', m.notable_news_flg,
        'owned_flg', m.owned_flg, 'player_id', m.player_id, 'short_title', m.short_title,
        'thumbnail', m.thumbnail, 'extra_json', m.extra_json),
    'article', json_object('article_no', c.article_no, 'headline', c.headline, 'date_published', c.date_published,
        'date_modified', c.date_modified, 'image', c.image, 'text', c.text))::VARCHAR AS json
FROM stored_metadata m JOIN stored_content c ON m.article_no = c.article_no
