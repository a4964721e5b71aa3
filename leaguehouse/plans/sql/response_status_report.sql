-- API responses per run and competition: ok (200 with a matches array), empty 200s, failures, payloads landed.
WITH r AS (
  SELECT *, CASE WHEN status_code = 200 AND json_valid(body)
                  AND json_type(body, '$.matches') = 'ARRAY'
                 THEN json_array_length(body, '$.matches') END AS n_items
  FROM match_responses
)
SELECT run_id, competition, COUNT(*) AS responses,
       COUNT(*) FILTER (WHERE n_items IS NOT NULL) AS ok,
       COUNT(*) FILTER (WHERE status_code = 200 AND n_items IS NULL) AS empty_ok,
       COUNT(*) FILTER (WHERE status_code <> 200) AS failed,
       CAST(COALESCE(SUM(n_items), 0) AS BIGINT) AS payloads,
       COUNT(DISTINCT CASE WHEN n_items IS NOT NULL THEN season END) AS seasons_landed,
       MIN(fetched_at) AS first_fetch, MAX(fetched_at) AS last_fetch
FROM r GROUP BY run_id, competition
