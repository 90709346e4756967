-- Per user, UTC day and prediction: distinct rows and their share of the user's distinct rows that day.
WITH d AS (
    SELECT DISTINCT user_id, timestamp, prediction,
        CAST(to_timestamp(0) + to_days(CAST(floor(timestamp / 86400000) AS INTEGER)) AS DATE) AS day
    FROM activity_results
), c AS (SELECT user_id, day, prediction, count(*)::BIGINT AS n_predictions FROM d GROUP BY ALL)
SELECT *, n_predictions / sum(n_predictions) OVER (PARTITION BY user_id, day) AS share FROM c
