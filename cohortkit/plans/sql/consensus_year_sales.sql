-- Units shipped in each year both supported boards contain.
WITH y AS (
  SELECT s.year, COUNT(*) AS pairs,
         SUM(CAST(r.critic_score * 100 AS BIGINT)) AS ct, COUNT(r.critic_score) AS cn,
         SUM(CAST(r.user_score * 100 AS BIGINT)) AS ut, COUNT(r.user_score) AS un
  FROM game_sales s JOIN game_reviews r ON s.game = r.game
  WHERE s.year IS NOT NULL
  GROUP BY s.year HAVING COUNT(*) > 4
), c AS (
  SELECT year FROM y ORDER BY CASE WHEN cn > 0 THEN ct / cn END DESC NULLS FIRST, year LIMIT 10
), u AS (
  SELECT year FROM y ORDER BY CASE WHEN un > 0 THEN ut / un END DESC NULLS FIRST, year LIMIT 10
), k AS (SELECT year FROM c INTERSECT SELECT year FROM u)
SELECT year, CAST(SUM(games_sold) AS DECIMAL(15,2)) AS total_games_sold
FROM game_sales WHERE year IN (SELECT year FROM k)
GROUP BY year
ORDER BY total_games_sold DESC NULLS FIRST, year
