SELECT min(record_id) AS record_id,
       [age::DOUBLE, sex::DOUBLE, cp::DOUBLE, trestbps::DOUBLE, chol::DOUBLE, fbs::DOUBLE, restecg::DOUBLE,
        thalach::DOUBLE, exang::DOUBLE, oldpeak, slope::DOUBLE, ca::DOUBLE, thal::DOUBLE] AS features,
       target AS label
FROM complete
GROUP BY age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
