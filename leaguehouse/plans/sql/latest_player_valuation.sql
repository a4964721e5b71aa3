-- The counted valuation per player and season: latest date at a league club, ties to larger value (NULL lowest), then larger club id.
WITH v AS (
  SELECT v.player_id, v.date, v.current_club_id AS club_id, c.domestic_competition_id AS competition,
         v.market_value_in_eur,
         CAST(year(v.date) - CASE WHEN month(v.date) < 8 THEN 1 ELSE 0 END AS VARCHAR) AS season
  FROM player_valuations v JOIN club_register c ON v.current_club_id = c.club_id
  WHERE c.domestic_competition_id IS NOT NULL AND month(v.date) <> 7
    AND (year(v.date) - CASE WHEN month(v.date) < 8 THEN 1 ELSE 0 END) BETWEEN 2019 AND 2025
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY player_id, season
            ORDER BY date DESC, market_value_in_eur DESC NULLS LAST, club_id DESC) AS rn
  FROM v
)
SELECT player_id, season, date, club_id, competition, market_value_in_eur FROM ranked WHERE rn = 1
