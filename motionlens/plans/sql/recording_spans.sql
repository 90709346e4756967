-- Recording spans per user and exact activity, split where the gap exceeds 1 s.
WITH named AS (
    SELECT * FROM labelled_acceleration WHERE activity IN ('Walking', 'Jogging', 'Standing', 'Sitting')
), gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY user_id, activity ORDER BY timestamp) AS gap FROM named
), marked AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 1000 THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id, activity ORDER BY timestamp, gap NULLS FIRST ROWS UNBOUNDED PRECEDING) AS span
    FROM gaps
), spans AS (
    SELECT user_id, activity, span, min(timestamp) AS start, max(timestamp) AS stop,
        CAST(floor((max(timestamp) - min(timestamp)) / 5000) AS BIGINT) AS intervals, count(*)::BIGINT AS n_samples
    FROM marked GROUP BY ALL
)
SELECT user_id, activity, start, stop, intervals, n_samples FROM spans
