-- The newest 100 valid samples of user 'demo-shared'.
SELECT * FROM (
    SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, x DESC, y DESC, z DESC) AS INTEGER) AS rank,
        timestamp, x, y, z
    FROM acceleration
    WHERE user_id = 'demo-shared' AND isfinite(x) AND isfinite(y) AND isfinite(z)
) WHERE rank <= 100
