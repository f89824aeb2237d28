-- The ten years with the highest mean critic score.
WITH y AS (
  SELECT s.year, SUM(CAST(r.critic_score * 100 AS BIGINT)) AS t, COUNT(r.critic_score) AS n
  FROM game_sales s JOIN game_reviews r ON s.game = r.game
  GROUP BY s.year
)
SELECT year,
       CAST(CASE WHEN n > 0 THEN sign(t) * ((2 * abs(t) + n) // (2 * n)) / 100.0 END AS DECIMAL(4,2)) AS avg_critic_score
FROM y
ORDER BY CASE WHEN n > 0 THEN t / n END DESC NULLS FIRST, year NULLS LAST
LIMIT 10
