SELECT min(record_id) AS record_id, age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang,
       oldpeak, slope, ca, thal, target
FROM complete
GROUP BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
