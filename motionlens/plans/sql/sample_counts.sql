-- Per user: all rows, valid rows and the stored time range.
SELECT user_id, count(*)::BIGINT AS n_rows,
    count(*) FILTER (WHERE isfinite(x) AND isfinite(y) AND isfinite(z))::BIGINT AS n_valid,
    min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM acceleration GROUP BY user_id
