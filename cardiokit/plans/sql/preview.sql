SELECT (row_number() OVER (ORDER BY record_id))::INT AS rank, record_id, age, sex, cp, trestbps, chol,
       fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
FROM heart_rows ORDER BY record_id LIMIT 10
