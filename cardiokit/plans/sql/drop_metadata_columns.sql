SELECT record_id, source_file, row_number, loaded_at, age, sex, cp, trestbps, chol, fbs, restecg,
       thalach, exang, oldpeak, slope, ca, thal, target
FROM heart_rows
