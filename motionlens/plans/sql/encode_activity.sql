-- Each distinct raw activity text, its class index when exactly a name, and its row count.
SELECT l.activity, t.activity_id, count(*)::BIGINT AS n_rows
FROM labelled_acceleration l LEFT JOIN activity_types t ON l.activity = t.name
GROUP BY ALL
