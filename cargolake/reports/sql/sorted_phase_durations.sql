-- The durations among which the estimated percentiles must lie.
SELECT fase_id, ano, list(elapsed ORDER BY elapsed) AS durations
FROM ${timed_passages}
WHERE elapsed >= 0
GROUP BY fase_id, ano
