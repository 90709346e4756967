-- Each valid sample's axes as the list [x, y, z].
SELECT user_id, timestamp, [x, y, z] AS xyz FROM acceleration
WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
