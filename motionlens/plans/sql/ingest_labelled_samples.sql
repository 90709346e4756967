-- Training samples with finite axes and an exact activity name, with the class index.
SELECT user_id, activity,
    CAST(CASE activity WHEN 'Walking' THEN 0 WHEN 'Jogging' THEN 1 WHEN 'Standing' THEN 2 WHEN 'Sitting' THEN 3 END AS INTEGER) AS activity_id,
    timestamp, x, y, z
FROM labelled_acceleration
WHERE isfinite(x) AND isfinite(y) AND isfinite(z) AND activity IN ('Walking', 'Jogging', 'Standing', 'Sitting')
