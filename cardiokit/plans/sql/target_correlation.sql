WITH e AS (
  SELECT age::DOUBLE AS age, (CASE WHEN sex = 'male' THEN 1 WHEN sex = 'female' THEN 0 END)::DOUBLE AS sex,
         cp::DOUBLE AS cp, trestbps::DOUBLE AS trestbps, chol::DOUBLE AS chol, fbs::DOUBLE AS fbs,
         restecg::DOUBLE AS restecg, thalach::DOUBLE AS thalach, exang::DOUBLE AS exang,
         CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak END AS oldpeak, slope::DOUBLE AS slope,
         ca::DOUBLE AS ca, thal::DOUBLE AS thal, target::DOUBLE AS target
  FROM heart_rows),
long AS (UNPIVOT e ON age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal
         INTO NAME feature VALUE value),
s AS (SELECT feature, count(*) AS n, corr(target, value) AS r, min(value) < max(value) AS va,
             min(target) < max(target) AS vb
      FROM long WHERE value IS NOT NULL AND target IS NOT NULL GROUP BY feature),
f AS (SELECT unnest(['age', 'sex', 'cp', 'trestbps', 'chol', 'fbs', 'restecg', 'thalach', 'exang', 'oldpeak',
                     'slope', 'ca', 'thal']) AS feature),
r AS (SELECT f.feature, CASE WHEN s.n >= 2 AND s.va AND s.vb THEN round_even(s.r, 3) END AS r
      FROM f LEFT JOIN s USING (feature))
SELECT (row_number() OVER (ORDER BY r ASC NULLS LAST, feature))::INT AS rank, feature, r, r > 0 AS positive
FROM r
