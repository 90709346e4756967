-- Each row with the index of its open 5 s interval (anchor 0), boundary rows dropped.
WITH r AS (SELECT user_id, timestamp, ((timestamp % 5000) + 5000) % 5000 AS r FROM acceleration)
SELECT user_id, timestamp, (timestamp - r) // 5000 + 1 AS interval_id FROM r WHERE r <> 0
