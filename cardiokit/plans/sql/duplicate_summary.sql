WITH t AS (
  SELECT (SELECT count(*) FROM heart_rows) AS raw_rows,
         (SELECT count(*) FROM complete) AS complete_rows,
         (SELECT count(*) FROM (SELECT DISTINCT age, sex, cp, trestbps, chol, fbs, restecg, thalach,
                 exang, oldpeak, slope, ca, thal, target FROM complete)) AS distinct_rows)
SELECT raw_rows::BIGINT AS raw_rows, complete_rows::BIGINT AS complete_rows,
       distinct_rows::BIGINT AS distinct_rows, (complete_rows - distinct_rows)::BIGINT AS duplicate_rows,
       CASE WHEN complete_rows > 0 THEN (complete_rows - distinct_rows) / complete_rows END AS duplicate_share
FROM t
