-- All rows of user 'demo-shared', values as stored.
SELECT timestamp, x, y, z FROM acceleration WHERE user_id = 'demo-shared'
