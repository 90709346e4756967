-- Samples whose y cut toward zero lies strictly above 0.9 of their window's maximum y.
WITH valid AS (
    SELECT user_id, timestamp, x, y, z, ((timestamp % 5000) + 5000) % 5000 AS r
    FROM acceleration
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
), win AS (
    SELECT user_id, (timestamp - r) // 5000 + 1 AS interval_id, timestamp, x, y, z
    FROM valid WHERE r <> 0
), stats AS (
    SELECT *, max(y) OVER (PARTITION BY user_id, interval_id) AS max_y FROM win
), peaks AS (
    SELECT user_id, interval_id, timestamp, y FROM stats WHERE trunc(y) > 0.9 * max_y
)
SELECT * FROM peaks
