-- Descriptions with '!', '?' and '/' turned into '.', and a '.' appended when there is none.
SELECT article_key, category, headline,
       CASE WHEN strpos(translate(short_description, '/!?', '...'), '.') > 0
            THEN translate(short_description, '/!?', '...')
            ELSE translate(short_description, '/!?', '...') || '.' END AS short_description,
       release_date, keywords
FROM articles
