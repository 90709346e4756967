-- Mean gap between successive distinct peak times per 5 s interval window, 0 with fewer than two.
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
), times AS (SELECT DISTINCT user_id, interval_id, timestamp AS peak_ts FROM peaks),
gaps AS (
    SELECT user_id, interval_id,
        peak_ts - lag(peak_ts) OVER (PARTITION BY user_id, interval_id ORDER BY peak_ts) AS gap_ms
    FROM times
), keys AS (SELECT DISTINCT user_id, interval_id FROM win)
SELECT k.user_id, k.interval_id, round(coalesce(avg(g.gap_ms), 0), 6) + 0.0 AS peak_interval
FROM keys k LEFT JOIN gaps g ON k.user_id = g.user_id AND k.interval_id = g.interval_id AND g.gap_ms IS NOT NULL
GROUP BY ALL
