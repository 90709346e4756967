-- Valid samples (every axis finite), one row per valid input row, values unchanged.
SELECT user_id, timestamp, x, y, z FROM acceleration
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
