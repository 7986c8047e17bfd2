SELECT record_id, CASE WHEN sex = 'male' THEN 1 WHEN sex = 'female' THEN 0 END AS sex_code
FROM heart_rows
