-- Valuations per league club (register rows with a competition), any date.
SELECT c.domestic_competition_id AS competition, c.club_id, c.name AS club_name,
       COUNT(*) AS valuations, COUNT(DISTINCT v.player_id) AS players,
       CAST(SUM(v.market_value_in_eur) AS BIGINT) AS total_value,
       MIN(v.date) AS first_date, MAX(v.date) AS last_date
FROM player_valuations v JOIN club_register c ON v.current_club_id = c.club_id
WHERE c.domestic_competition_id IS NOT NULL
GROUP BY c.domestic_competition_id, c.club_id, c.name
