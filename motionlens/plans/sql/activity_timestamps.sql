-- Timestamps of user 'pilot-lab' rows with activity exactly 'Walking'.
SELECT timestamp FROM labelled_acceleration WHERE user_id = 'pilot-lab' AND activity = 'Walking'
