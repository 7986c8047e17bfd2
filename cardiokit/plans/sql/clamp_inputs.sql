SELECT request_id,
       CASE WHEN age < 29 THEN 29 WHEN age > 77 THEN 77 ELSE age END AS age,
       CASE WHEN trestbps < 94 THEN 94 WHEN trestbps > 200 THEN 200 ELSE trestbps END AS trestbps,
       CASE WHEN chol < 126 THEN 126 WHEN chol > 564 THEN 564 ELSE chol END AS chol,
       CASE WHEN thalach < 71 THEN 71 WHEN thalach > 202 THEN 202 ELSE thalach END AS thalach,
       CASE WHEN isnan(oldpeak) THEN NULL WHEN oldpeak < 0.0 THEN 0.0 WHEN oldpeak > 6.2 THEN 6.2
            ELSE oldpeak END AS oldpeak
FROM first
