-- Summary statistics for every column of the game sales table.
SELECT 'game' AS col, CAST(COUNT(*) AS BIGINT) AS n, CAST(COUNT(*) - COUNT(game) AS BIGINT) AS nulls,
       CAST(COUNT(DISTINCT game) AS BIGINT) AS n_distinct, MIN(game) AS min_value, MAX(game) AS max_value,
       CAST(NULL AS DOUBLE) AS mean FROM game_sales
UNION ALL SELECT 'platform', COUNT(*), COUNT(*) - COUNT(platform), COUNT(DISTINCT platform), MIN(platform), MAX(platform), NULL FROM game_sales
UNION ALL SELECT 'publisher', COUNT(*), COUNT(*) - COUNT(publisher), COUNT(DISTINCT publisher), MIN(publisher), MAX(publisher), NULL FROM game_sales
UNION ALL SELECT 'developer', COUNT(*), COUNT(*) - COUNT(developer), COUNT(DISTINCT developer), MIN(developer), MAX(developer), NULL FROM game_sales
UNION ALL SELECT 'games_sold', COUNT(*), COUNT(*) - COUNT(games_sold), COUNT(DISTINCT games_sold),
       CAST(MIN(games_sold) AS VARCHAR), CAST(MAX(games_sold) AS VARCHAR), CAST(AVG(games_sold) AS DOUBLE) FROM game_sales
UNION ALL SELECT 'year', COUNT(*), COUNT(*) - COUNT(year), COUNT(DISTINCT year),
       CAST(MIN(year) AS VARCHAR), CAST(MAX(year) AS VARCHAR), CAST(AVG(year) AS DOUBLE) FROM game_sales
