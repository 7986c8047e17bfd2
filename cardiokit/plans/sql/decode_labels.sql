SELECT record_id,
       CASE WHEN target = 0 THEN 'Sehat' WHEN target = 1 THEN 'Sakit Jantung' END AS status,
       CASE WHEN sex = 'male' THEN 'Male' WHEN sex = 'female' THEN 'Female' END AS sex_label
FROM heart_rows
