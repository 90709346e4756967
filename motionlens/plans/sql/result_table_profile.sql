-- Per user: rows, repeats, conflicting (user, timestamp) pairs, error texts and time range.
WITH pairs AS (
    SELECT user_id, timestamp, count(DISTINCT prediction) AS texts FROM activity_results GROUP BY ALL
), d AS (SELECT user_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM activity_results) GROUP BY ALL)
SELECT a.user_id, count(*)::BIGINT AS n_rows, (count(*) - any_value(d.n_distinct))::BIGINT AS n_repeats,
    any_value((SELECT count(*) FROM pairs p WHERE p.user_id = a.user_id AND p.texts >= 2))::BIGINT AS n_conflicts,
    count(*) FILTER (WHERE prediction = '!!ERROR!! Activity not defined')::BIGINT AS n_errors,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM activity_results a JOIN d ON a.user_id = d.user_id GROUP BY a.user_id
