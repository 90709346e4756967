-- Episodes of one prediction per user, split at changes and pauses over 15 s.
WITH k AS (
    SELECT user_id, timestamp, min(prediction) AS prediction FROM activity_results GROUP BY ALL
), l AS (
    SELECT *, lag(timestamp) OVER w AS pts, lag(prediction) OVER w AS ppred
    FROM k WINDOW w AS (PARTITION BY user_id ORDER BY timestamp)
), s AS (
    SELECT *, sum(CASE WHEN pts IS NULL OR prediction <> ppred OR timestamp - pts > 15000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS episode
    FROM l
)
SELECT user_id, min(timestamp) AS start_ts, max(timestamp) AS end_ts, min(prediction) AS prediction,
    count(*)::BIGINT AS n_predictions
FROM s GROUP BY user_id, episode
