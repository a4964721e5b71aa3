-- Players whose birth date text is present but not a real YYYY-MM-DD day (optionally with a time).
SELECT player_id, date_of_birth,
       CASE WHEN regexp_matches(date_of_birth, '^\s*$') THEN 'empty' ELSE 'invalid' END AS reason
FROM players
WHERE date_of_birth IS NOT NULL
  AND NOT (regexp_matches(date_of_birth, '\A\d{4}-\d{2}-\d{2}( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z')
           AND try_strptime(substr(date_of_birth, 1, 10), '%Y-%m-%d') IS NOT NULL)
