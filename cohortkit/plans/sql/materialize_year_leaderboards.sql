-- The three yearly leaderboards, one row per (board, year).
WITH pairs AS (
  SELECT s.year, r.critic_score, r.user_score FROM game_sales s JOIN game_reviews r ON s.game = r.game
),
y AS (
  SELECT year, COUNT(*) AS pairs,
         SUM(CAST(critic_score * 100 AS BIGINT)) AS ct, COUNT(critic_score) AS cn,
         SUM(CAST(user_score * 100 AS BIGINT)) AS ut, COUNT(user_score) AS un
  FROM pairs GROUP BY year
),
critic_all AS (
  SELECT year, CAST(NULL AS BIGINT) AS num_games,
         CAST(CASE WHEN cn > 0 THEN sign(ct) * ((2 * abs(ct) + cn) // (2 * cn)) / 100.0 END AS DECIMAL(4,2)) AS avg_score
  FROM y ORDER BY CASE WHEN cn > 0 THEN ct / cn END DESC NULLS FIRST, year NULLS LAST LIMIT 10
),
critic_supported AS (
  SELECT year, CAST(pairs AS BIGINT) AS num_games,
         CAST(CASE WHEN cn > 0 THEN sign(ct) * ((2 * abs(ct) + cn) // (2 * cn)) / 100.0 END AS DECIMAL(4,2)) AS avg_score
  FROM y WHERE year IS NOT NULL AND pairs > 4
  ORDER BY CASE WHEN cn > 0 THEN ct / cn END DESC NULLS FIRST, year NULLS LAST LIMIT 10
),
user_supported AS (
  SELECT year, CAST(pairs AS BIGINT) AS num_games,
         CAST(CASE WHEN un > 0 THEN sign(ut) * ((2 * abs(ut) + un) // (2 * un)) / 100.0 END AS DECIMAL(4,2)) AS avg_score
  FROM y WHERE year IS NOT NULL AND pairs > 4
  ORDER BY CASE WHEN un > 0 THEN ut / un END DESC NULLS FIRST, year NULLS LAST LIMIT 10
)
SELECT 'critic_all' AS board, * FROM critic_all
UNION ALL SELECT 'critic_supported', * FROM critic_supported
UNION ALL SELECT 'user_supported', * FROM user_supported
