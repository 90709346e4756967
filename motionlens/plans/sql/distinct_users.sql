-- Every distinct user id, compared exactly.
SELECT DISTINCT user_id FROM acceleration
