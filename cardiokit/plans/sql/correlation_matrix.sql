WITH e AS (
  SELECT age::DOUBLE AS age, (CASE WHEN sex = 'male' THEN 1 WHEN sex = 'female' THEN 0 END)::DOUBLE AS sex,
         cp::DOUBLE AS cp, trestbps::DOUBLE AS trestbps, chol::DOUBLE AS chol, fbs::DOUBLE AS fbs,
         restecg::DOUBLE AS restecg, thalach::DOUBLE AS thalach, exang::DOUBLE AS exang,
         CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak END AS oldpeak, slope::DOUBLE AS slope,
         ca::DOUBLE AS ca, thal::DOUBLE AS thal, target::DOUBLE AS target, row_number() OVER () AS rid
  FROM heart_rows),
long AS (UNPIVOT e ON age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
         INTO NAME name VALUE value),
pairs AS (SELECT x.name AS a, y.name AS b, x.value AS xv, y.value AS yv
          FROM long x JOIN long y ON x.rid = y.rid),
stats AS (SELECT a, b, count(*) AS n, corr(yv, xv) AS r, min(xv) < max(xv) AS va, min(yv) < max(yv) AS vb
          FROM pairs GROUP BY a, b),
names AS (SELECT unnest(['age', 'sex', 'cp', 'trestbps', 'chol', 'fbs', 'restecg', 'thalach', 'exang',
                         'oldpeak', 'slope', 'ca', 'thal', 'target']) AS name)
SELECT x.name AS a, y.name AS b,
       CASE WHEN s.n >= 2 AND s.va AND s.vb THEN (CASE WHEN x.name = y.name THEN 1.0 ELSE s.r END) END AS r
FROM names x CROSS JOIN names y LEFT JOIN stats s ON s.a = x.name AND s.b = y.name
