-- Valid training rows numbered per user and activity in (timestamp, x, y, z) order.
SELECT user_id, activity,
    row_number() OVER (PARTITION BY user_id, activity ORDER BY timestamp, x, y, z)::BIGINT AS seq,
    timestamp, x, y, z
FROM labelled_acceleration WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
