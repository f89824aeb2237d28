-- Years on the critics' all-years board that the supported board drops.
WITH y AS (
  SELECT s.year, COUNT(*) AS pairs, SUM(CAST(r.critic_score * 100 AS BIGINT)) AS t, COUNT(r.critic_score) AS n
  FROM game_sales s JOIN game_reviews r ON s.game = r.game
  GROUP BY s.year
), scored AS (
  SELECT year, pairs, CASE WHEN n > 0 THEN t / n END AS m,
         CAST(CASE WHEN n > 0 THEN sign(t) * ((2 * abs(t) + n) // (2 * n)) / 100.0 END AS DECIMAL(4,2)) AS avg_critic_score
  FROM y
), a AS (
  SELECT year, avg_critic_score FROM scored ORDER BY m DESC NULLS FIRST, year NULLS LAST LIMIT 10
), b AS (
  SELECT year, avg_critic_score FROM scored WHERE year IS NOT NULL AND pairs > 4
  ORDER BY m DESC NULLS FIRST, year NULLS LAST LIMIT 10
), d AS (SELECT * FROM a EXCEPT SELECT * FROM b)
SELECT year, avg_critic_score FROM d ORDER BY avg_critic_score DESC NULLS FIRST, year NULLS LAST
