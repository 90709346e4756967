-- Distinct users per UTC day of the stored timestamp (exact; the job may estimate within 5%).
SELECT CAST(to_timestamp(0) + to_days(CAST(floor(timestamp / 86400000) AS INTEGER)) AS DATE) AS day,
    count(DISTINCT user_id)::BIGINT AS n_users_approx
FROM acceleration GROUP BY ALL
