-- The ten best-selling rows by units shipped.
SELECT game, platform, publisher, developer, games_sold, year
FROM game_sales
ORDER BY games_sold DESC NULLS FIRST, game NULLS LAST, platform NULLS LAST, publisher NULLS LAST,
         developer NULLS LAST, year NULLS LAST
LIMIT 10
