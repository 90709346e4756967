-- (user, timestamp) keys with two or more rows and their distinct readings.
SELECT user_id, timestamp, count(*)::BIGINT AS n_rows,
    count(DISTINCT (coalesce(CAST(x AS VARCHAR), 'null'), coalesce(CAST(y AS VARCHAR), 'null'), coalesce(CAST(z AS VARCHAR), 'null')))::BIGINT AS n_readings,
    count(DISTINCT (coalesce(CAST(x AS VARCHAR), 'null'), coalesce(CAST(y AS VARCHAR), 'null'), coalesce(CAST(z AS VARCHAR), 'null'))) > 1 AS conflicting
FROM acceleration GROUP BY user_id, timestamp HAVING count(*) >= 2
