-- Samples of each declared window's 5 s intervals counted back from stop, numbered oldest first.
WITH w AS (
    SELECT DISTINCT * FROM recording_windows WHERE stop_ms IS NOT NULL AND intervals >= 1
), req AS (
    SELECT window_id, user_id, activity, stop_ms, unnest(range(1 - intervals, 1))::BIGINT AS interval_index FROM w
)
SELECT r.window_id, r.interval_index,
    row_number() OVER (PARTITION BY r.window_id, r.interval_index
        ORDER BY s.timestamp ASC NULLS FIRST, s.x ASC NULLS FIRST, s.y ASC NULLS FIRST, s.z ASC NULLS FIRST)::BIGINT AS seq,
    s.timestamp, s.x, s.y, s.z
FROM req r JOIN labelled_acceleration s ON s.user_id = r.user_id AND s.activity = r.activity
    AND s.timestamp > r.stop_ms + (r.interval_index - 1) * 5000 AND s.timestamp < r.stop_ms + r.interval_index * 5000
