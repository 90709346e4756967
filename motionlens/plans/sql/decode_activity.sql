-- Each distinct raw activity text, its code and the name decoded back (error text when unknown).
SELECT l.activity, any_value(t.activity_id) AS code,
    coalesce(CASE any_value(t.activity_id) WHEN 0 THEN 'Walking' WHEN 1 THEN 'Jogging' WHEN 2 THEN 'Standing' WHEN 3 THEN 'Sitting' END,
             '!!ERROR!! Activity not defined') AS decoded
FROM labelled_acceleration l LEFT JOIN activity_types t ON l.activity = t.name
GROUP BY l.activity
