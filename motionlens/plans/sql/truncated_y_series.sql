-- Each valid sample's time and y cut toward zero.
SELECT user_id, timestamp, CAST(trunc(y) AS BIGINT) AS y_trunc FROM acceleration
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
