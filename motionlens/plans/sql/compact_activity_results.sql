-- One row per (user_id, timestamp); the job keeps the smallest text of a conflicting pair.
SELECT user_id, timestamp, min(prediction) AS prediction FROM activity_results GROUP BY ALL
