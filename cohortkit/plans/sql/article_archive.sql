-- The archive as stored.
SELECT article_key, category, headline, short_description, release_date, keywords FROM articles
