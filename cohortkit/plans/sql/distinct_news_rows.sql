-- The raw news feed with exact duplicate rows removed.
SELECT DISTINCT link, headline, category, short_description, authors, date, keywords FROM news_feed
