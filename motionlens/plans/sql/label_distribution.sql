-- Training intervals and users per activity, with each activity's share.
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
), inside AS (
    SELECT m.user_id, m.activity, s.stop, s.intervals, m.timestamp, m.x, m.y, m.z,
        m.timestamp - s.stop AS d, (((m.timestamp - s.stop) % 5000) + 5000) % 5000 AS r
    FROM marked m JOIN spans s ON m.user_id = s.user_id AND m.activity = s.activity AND m.span = s.span
    WHERE isfinite(m.x) AND isfinite(m.y) AND isfinite(m.z)
), iv AS (
    SELECT user_id, activity, stop, (d - r) // 5000 + 1 AS interval_index, timestamp, x, y, z
    FROM inside WHERE r <> 0 AND (d - r) // 5000 + 1 >= 1 - intervals
), stats AS (
    SELECT *, avg(x) OVER g AS mx, avg(y) OVER g AS my, avg(z) OVER g AS mz, max(y) OVER g AS max_y
    FROM iv WINDOW g AS (PARTITION BY user_id, activity, stop, interval_index)
), marked_peaks AS (
    SELECT *, CASE WHEN trunc(y) > 0.9 * max_y THEN timestamp END AS pt FROM stats
), rows AS (SELECT DISTINCT user_id, activity, stop, interval_index FROM iv)
SELECT activity,
    CAST(CASE activity WHEN 'Walking' THEN 0 WHEN 'Jogging' THEN 1 WHEN 'Standing' THEN 2 WHEN 'Sitting' THEN 3 END AS DOUBLE) AS label,
    count(*)::BIGINT AS n_intervals, count(DISTINCT user_id)::BIGINT AS n_users,
    count(*) / sum(count(*)) OVER () AS share
FROM rows GROUP BY activity
