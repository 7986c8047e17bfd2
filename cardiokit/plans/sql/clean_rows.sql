-- Shared table expressions: heart_rows with sex encoded and NaN as NULL (encoded),
-- and the rows of it where all 13 features and the label are present (complete).
encoded AS (
  SELECT record_id, source_file, age,
         CASE WHEN sex = 'male' THEN 1 WHEN sex = 'female' THEN 0 END AS sex,
         cp, trestbps, chol, fbs, restecg, thalach, exang,
         CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak END AS oldpeak,
         slope, ca, thal, target
  FROM heart_rows),
complete AS (
  SELECT * FROM encoded
  WHERE age IS NOT NULL AND sex IS NOT NULL AND cp IS NOT NULL AND trestbps IS NOT NULL
    AND chol IS NOT NULL AND fbs IS NOT NULL AND restecg IS NOT NULL AND thalach IS NOT NULL
    AND exang IS NOT NULL AND oldpeak IS NOT NULL AND slope IS NOT NULL AND ca IS NOT NULL
    AND thal IS NOT NULL AND target IS NOT NULL)
