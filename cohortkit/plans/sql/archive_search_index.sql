WITH texts AS (SELECT article_key, 1 AS h, headline AS t FROM articles UNION ALL SELECT article_key, 0, short_description FROM articles),
words AS (SELECT article_key, h, nfc_normalize(lower(unnest(regexp_extract_all(t, '[\p{L}\p{M}\p{Nd}]+')))) AS word FROM texts),
found AS (SELECT word, article_key, sum(h)::bigint AS in_headline, sum(1 - h)::bigint AS in_description FROM words GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY word) FROM found
