-- Each user's newest stored prediction; the smallest text when that time carries several.
SELECT user_id, max(timestamp) AS timestamp,
    min(prediction) FILTER (WHERE timestamp = mx) AS prediction
FROM (SELECT *, max(timestamp) OVER (PARTITION BY user_id) AS mx FROM activity_results)
GROUP BY user_id
