-- Per declared window: copies, open, reversed, known activity and training rows between start and stop.
WITH w AS (
    SELECT window_id, count(*)::BIGINT AS n_copies, any_value(user_id) AS user_id, any_value(activity) AS activity,
        any_value(start_ms) AS start_ms, any_value(stop_ms) AS stop_ms
    FROM recording_windows GROUP BY window_id
)
SELECT w.window_id, n_copies, stop_ms IS NULL AS is_open, coalesce(stop_ms < start_ms, false) AS is_reversed,
    coalesce(activity IN ('Walking', 'Jogging', 'Standing', 'Sitting'), false) AS known_activity,
    (SELECT count(*) FROM labelled_acceleration s
     WHERE s.user_id = w.user_id AND s.activity = w.activity AND s.timestamp >= w.start_ms AND s.timestamp <= w.stop_ms)::BIGINT AS n_inside
FROM w
