-- Sales rows (or sales-review pairs) of a titled sale with no score at all.
SELECT CAST(COUNT(*) AS BIGINT) AS count
FROM game_sales s LEFT JOIN game_reviews r ON s.game = r.game
WHERE s.game IS NOT NULL AND r.critic_score IS NULL AND r.user_score IS NULL
