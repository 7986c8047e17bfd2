WITH e AS (SELECT CASE WHEN sex = 'male' THEN 1 WHEN sex = 'female' THEN 0 END AS sex,
                  cp, fbs, restecg, exang, slope, ca, thal FROM heart_rows),
long AS (UNPIVOT e ON sex, cp, fbs, restecg, exang, slope, ca, thal INTO NAME feature VALUE value)
SELECT feature, value::INT AS value, count(*)::BIGINT AS count FROM long
WHERE value IS NOT NULL GROUP BY feature, value
