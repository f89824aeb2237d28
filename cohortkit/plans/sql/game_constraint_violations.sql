-- Rows breaking the catalogue's key, length and score rules.
WITH sd AS (SELECT COALESCE(SUM(n), 0) AS v FROM (
  SELECT COUNT(*) AS n FROM game_sales WHERE game IS NOT NULL GROUP BY game HAVING COUNT(*) > 1)),
rd AS (SELECT COALESCE(SUM(n), 0) AS v FROM (
  SELECT COUNT(*) AS n FROM game_reviews WHERE game IS NOT NULL GROUP BY game HAVING COUNT(*) > 1))
SELECT 'game_sales' AS tbl, 'not_null' AS rule, 'game' AS col,
       CAST((SELECT COUNT(*) FROM game_sales WHERE game IS NULL) AS BIGINT) AS violations
UNION ALL SELECT 'game_sales', 'unique', 'game', CAST((SELECT v FROM sd) AS BIGINT)
UNION ALL SELECT 'game_sales', 'max_length', 'game', CAST((SELECT COUNT(*) FROM game_sales WHERE length(game) > 100) AS BIGINT)
UNION ALL SELECT 'game_sales', 'max_length', 'platform', CAST((SELECT COUNT(*) FROM game_sales WHERE length(platform) > 64) AS BIGINT)
UNION ALL SELECT 'game_sales', 'max_length', 'publisher', CAST((SELECT COUNT(*) FROM game_sales WHERE length(publisher) > 64) AS BIGINT)
UNION ALL SELECT 'game_sales', 'max_length', 'developer', CAST((SELECT COUNT(*) FROM game_sales WHERE length(developer) > 64) AS BIGINT)
UNION ALL SELECT 'game_reviews', 'not_null', 'game', CAST((SELECT COUNT(*) FROM game_reviews WHERE game IS NULL) AS BIGINT)
UNION ALL SELECT 'game_reviews', 'unique', 'game', CAST((SELECT v FROM rd) AS BIGINT)
UNION ALL SELECT 'game_reviews', 'max_length', 'game', CAST((SELECT COUNT(*) FROM game_reviews WHERE length(game) > 100) AS BIGINT)
UNION ALL SELECT 'game_reviews', 'range', 'critic_score', CAST((SELECT COUNT(*) FROM game_reviews WHERE critic_score < 0 OR critic_score > 10) AS BIGINT)
UNION ALL SELECT 'game_reviews', 'range', 'user_score', CAST((SELECT COUNT(*) FROM game_reviews WHERE user_score < 0 OR user_score > 10) AS BIGINT)
