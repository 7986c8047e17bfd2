WITH v AS (
  SELECT record_id, list_filter([
    CASE WHEN NOT coalesce(age BETWEEN 20 AND 80, false) THEN 'age' END,
    CASE WHEN NOT coalesce(sex IN ('male', 'female'), false) THEN 'sex' END,
    CASE WHEN NOT coalesce(cp BETWEEN 0 AND 3, false) THEN 'cp' END,
    CASE WHEN NOT coalesce(trestbps BETWEEN 94 AND 200, false) THEN 'trestbps' END,
    CASE WHEN NOT coalesce(chol BETWEEN 126 AND 564, false) THEN 'chol' END,
    CASE WHEN NOT coalesce(fbs BETWEEN 0 AND 1, false) THEN 'fbs' END,
    CASE WHEN NOT coalesce(restecg BETWEEN 0 AND 2, false) THEN 'restecg' END,
    CASE WHEN NOT coalesce(thalach BETWEEN 71 AND 202, false) THEN 'thalach' END,
    CASE WHEN NOT coalesce(exang BETWEEN 0 AND 1, false) THEN 'exang' END,
    CASE WHEN isnan(oldpeak) OR NOT coalesce(oldpeak BETWEEN 0.0 AND 6.2, false) THEN 'oldpeak' END,
    CASE WHEN NOT coalesce(slope BETWEEN 0 AND 2, false) THEN 'slope' END,
    CASE WHEN NOT coalesce(ca BETWEEN 0 AND 3, false) THEN 'ca' END,
    CASE WHEN NOT coalesce(thal BETWEEN 0 AND 2, false) THEN 'thal' END,
    CASE WHEN NOT coalesce(target BETWEEN 0 AND 1, false) THEN 'target' END], lambda x: x IS NOT NULL) AS bad_columns
  FROM heart_rows)
SELECT record_id, len(bad_columns) = 0 AS is_valid, bad_columns FROM v
