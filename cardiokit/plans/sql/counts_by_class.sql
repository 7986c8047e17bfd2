WITH s AS (
  SELECT CASE WHEN target = 0 THEN 'Sehat' WHEN target = 1 THEN 'Sakit Jantung' END AS status,
         CASE WHEN sex = 'male' THEN 'Male' WHEN sex = 'female' THEN 'Female' END AS sex_value,
         CAST(cp AS VARCHAR) AS cp_value FROM heart_rows)
SELECT 'sex' AS feature, sex_value AS value, status, count(*)::BIGINT AS count FROM s
WHERE status IS NOT NULL AND sex_value IS NOT NULL GROUP BY sex_value, status
UNION ALL
SELECT 'cp', cp_value, status, count(*)::BIGINT FROM s
WHERE status IS NOT NULL AND cp_value IS NOT NULL GROUP BY cp_value, status
