WITH sold AS (SELECT year, count(DISTINCT game) AS titles, sum(games_sold)::decimal(15,2) AS units FROM game_sales GROUP BY 1),
scored AS (SELECT year, sum((critic_score * 100)::bigint) AS c, count(critic_score) AS cn, sum((user_score * 100)::bigint) AS u, count(user_score) AS un
           FROM game_sales JOIN game_reviews USING (game) GROUP BY 1)
SELECT sold.year, titles, units, (CASE WHEN cn > 0 THEN ((2 * c + cn) // (2 * cn)) / 100.0 END)::decimal(4,2),
       (CASE WHEN un > 0 THEN ((2 * u + un) // (2 * un)) / 100.0 END)::decimal(4,2)
FROM sold LEFT JOIN scored ON sold.year IS NOT DISTINCT FROM scored.year
