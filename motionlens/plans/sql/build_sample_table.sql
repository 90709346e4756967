-- One whole reading per account and time: the greatest by x, y, z.
SELECT user_id, timestamp, reading.x AS x, reading.y AS y, reading.z AS z
FROM (
    SELECT lower(regexp_replace(user_id, '^\s+|\s+$', '', 'g')) AS user_id,
           CASE WHEN timestamp BETWEEN 1000000000 AND 9999999999 THEN timestamp * 1000 ELSE timestamp END AS timestamp,
           max({'x': x, 'y': y, 'z': z}) AS reading
    FROM acceleration WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
    GROUP BY 1, 2
)
