-- Largest stored value of each axis per 5 s interval window.
WITH valid AS (
    SELECT user_id, timestamp, x, y, z, ((timestamp % 5000) + 5000) % 5000 AS r
    FROM acceleration
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
), win AS (
    SELECT user_id, (timestamp - r) // 5000 + 1 AS interval_id, timestamp, x, y, z
    FROM valid WHERE r <> 0
)
SELECT user_id, interval_id, max(x) AS max_x, max(y) AS max_y, max(z) AS max_z
FROM win GROUP BY ALL
