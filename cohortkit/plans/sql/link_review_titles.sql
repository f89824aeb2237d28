-- Every review title against every sales title.
WITH s AS (SELECT DISTINCT game FROM game_sales WHERE game IS NOT NULL), r AS (SELECT DISTINCT game FROM game_reviews WHERE game IS NOT NULL),
forms AS (SELECT game, lower(regexp_replace(game, '[^\p{L}\p{Nd}]', '', 'g')) AS plain,
                 [lower(n) FOR n IN regexp_extract_all(game, '\p{L}+|\p{Nd}+') IF regexp_full_match(n, '\p{Nd}+|[IVXivx]+')] AS numbers
          FROM (SELECT * FROM s UNION SELECT * FROM r)),
pairs AS (
  SELECT sf.game AS sales_game, rf.game AS review_game,
         CASE WHEN sf.game = rf.game THEN 1 WHEN sf.plain = rf.plain AND sf.plain <> '' THEN 2
              WHEN length(sf.plain) >= 5 AND length(rf.plain) >= 5 AND sf.numbers = rf.numbers
                   AND abs(length(sf.plain) - length(rf.plain)) <= 1 AND damerau_levenshtein(sf.plain, rf.plain) = 1 THEN 3 END AS kind
  FROM forms sf JOIN s ON s.game = sf.game, forms rf JOIN r ON r.game = rf.game),
best AS (SELECT review_game, arg_min(sales_game, (kind, sales_game)) AS sales_game, min(kind) AS kind FROM pairs WHERE kind IS NOT NULL GROUP BY 1)
SELECT sales_game, r.game, coalesce(['exact', 'plain', 'slip'][kind], 'none') FROM r LEFT JOIN best ON review_game = r.game
UNION ALL SELECT game, NULL, 'none' FROM s WHERE game NOT IN (SELECT sales_game FROM best)
