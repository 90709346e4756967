-- Per 5 s interval window: peak rows, distinct peak times, first and last peak time.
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
), keys AS (SELECT DISTINCT user_id, interval_id FROM win)
SELECT k.user_id, k.interval_id,
    count(p.timestamp)::BIGINT AS n_peaks, count(DISTINCT p.timestamp)::BIGINT AS n_peak_times,
    min(p.timestamp) AS first_peak_ts, max(p.timestamp) AS last_peak_ts
FROM keys k LEFT JOIN peaks p ON k.user_id = p.user_id AND k.interval_id = p.interval_id
GROUP BY ALL
