-- Valuations per season window (1 Aug Y .. 30 Jun Y+1, seasons 2019-2025); July and other dates under a NULL season.
WITH v AS (
  SELECT player_id, market_value_in_eur,
         CASE WHEN month(date) <> 7
               AND (year(date) - CASE WHEN month(date) < 8 THEN 1 ELSE 0 END) BETWEEN 2019 AND 2025
              THEN CAST(year(date) - CASE WHEN month(date) < 8 THEN 1 ELSE 0 END AS VARCHAR) END AS season
  FROM player_valuations
)
SELECT season, COUNT(*) AS valuations, COUNT(DISTINCT player_id) AS players,
       COUNT(*) FILTER (WHERE market_value_in_eur IS NULL) AS null_values
FROM v GROUP BY season
