-- Valuation rows per kind of missing reference or value; a row may count under several kinds.
WITH k AS (
  SELECT v.player_id, 'player' AS kind FROM player_valuations v
  WHERE NOT EXISTS (SELECT 1 FROM players p WHERE p.player_id = v.player_id)
  UNION ALL
  SELECT v.player_id, 'club' FROM player_valuations v
  WHERE v.current_club_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM club_register c WHERE c.club_id = v.current_club_id)
  UNION ALL
  SELECT player_id, 'club_null' FROM player_valuations WHERE current_club_id IS NULL
  UNION ALL
  SELECT player_id, 'value_null' FROM player_valuations WHERE market_value_in_eur IS NULL
)
SELECT kind, COUNT(*) AS rows, COUNT(DISTINCT player_id) AS distinct_ids FROM k GROUP BY kind
