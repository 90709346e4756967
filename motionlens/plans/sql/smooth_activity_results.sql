-- Each kept prediction beside the text that most rows within 12.5 s of it carry.
WITH kept AS (
    SELECT user_id, timestamp, min(prediction) AS prediction FROM activity_results GROUP BY ALL
), votes AS (
    SELECT k.user_id, k.timestamp, k.prediction, v.prediction AS smoothed, count(*) AS n
    FROM kept k JOIN kept v ON k.user_id IS NOT DISTINCT FROM v.user_id
        AND (abs(v.timestamp - k.timestamp) <= 12500 OR (k.timestamp IS NULL AND v.timestamp IS NULL))
    GROUP BY ALL
)
SELECT user_id, timestamp, prediction, smoothed, CAST(sum(n) OVER (PARTITION BY user_id, timestamp) AS BIGINT) AS n_voters
FROM votes
QUALIFY row_number() OVER (
    PARTITION BY user_id, timestamp
    ORDER BY smoothed IS NULL, n DESC, (smoothed IS NOT DISTINCT FROM prediction) DESC, smoothed
) = 1
