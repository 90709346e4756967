-- Rows with a null, NaN or infinite axis and the first bad axis with its kind.
SELECT user_id, timestamp, x, y, z,
    CASE
        WHEN x IS NULL THEN 'x:null' WHEN isnan(x) THEN 'x:nan' WHEN isinf(x) THEN 'x:infinite'
        WHEN y IS NULL THEN 'y:null' WHEN isnan(y) THEN 'y:nan' WHEN isinf(y) THEN 'y:infinite'
        WHEN z IS NULL THEN 'z:null' WHEN isnan(z) THEN 'z:nan' WHEN isinf(z) THEN 'z:infinite'
    END AS reason
FROM acceleration
WHERE NOT coalesce(isfinite(x) AND isfinite(y) AND isfinite(z), false)
