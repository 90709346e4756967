-- Each user's newest 100 valid samples, ranked by timestamp, x, y, z descending.
SELECT * FROM (
    SELECT user_id,
        CAST(row_number() OVER (PARTITION BY user_id ORDER BY timestamp DESC, x DESC, y DESC, z DESC) AS INTEGER) AS rank,
        timestamp, x, y, z
    FROM acceleration
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
) WHERE rank <= 100
