SELECT age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal,
       count(*) FILTER (WHERE target = 1)::BIGINT AS positives,
       count(*) FILTER (WHERE target = 0)::BIGINT AS negatives
FROM complete
GROUP BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal
HAVING count(*) FILTER (WHERE target = 1) > 0 AND count(*) FILTER (WHERE target = 0) > 0
