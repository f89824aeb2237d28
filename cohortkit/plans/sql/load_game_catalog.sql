-- Accepted sales rows: a unique, present title of at most 100 characters, other text at most 64.
SELECT game, platform, publisher, developer, games_sold, year
FROM game_sales
WHERE game IS NOT NULL AND length(game) <= 100
  AND coalesce(length(platform), 0) <= 64 AND coalesce(length(publisher), 0) <= 64
  AND coalesce(length(developer), 0) <= 64
  AND game IN (SELECT game FROM game_sales WHERE game IS NOT NULL GROUP BY game HAVING COUNT(*) = 1)
