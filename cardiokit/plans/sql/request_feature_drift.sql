clean AS (SELECT DISTINCT age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
          FROM complete),
tl AS (UNPIVOT (SELECT age::DOUBLE AS age, cp::DOUBLE AS cp, trestbps::DOUBLE AS trestbps, chol::DOUBLE AS chol,
                       fbs::DOUBLE AS fbs, restecg::DOUBLE AS restecg, thalach::DOUBLE AS thalach,
                       exang::DOUBLE AS exang, oldpeak, slope::DOUBLE AS slope, ca::DOUBLE AS ca,
                       thal::DOUBLE AS thal FROM clean)
       ON age, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal
       INTO NAME feature VALUE value),
rl AS (SELECT * FROM (UNPIVOT (SELECT age::DOUBLE AS age, cp::DOUBLE AS cp, trestbps::DOUBLE AS trestbps,
                       chol::DOUBLE AS chol, fbs::DOUBLE AS fbs, restecg::DOUBLE AS restecg,
                       thalach::DOUBLE AS thalach, exang::DOUBLE AS exang,
                       CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak END AS oldpeak, slope::DOUBLE AS slope,
                       ca::DOUBLE AS ca, thal::DOUBLE AS thal FROM first)
       ON age, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal
       INTO NAME feature VALUE value) WHERE value IS NOT NULL),
t AS (SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_std FROM tl GROUP BY feature),
r AS (SELECT feature, avg(value) AS request_mean, stddev_pop(value) AS request_std,
             count(*)::BIGINT AS request_count FROM rl GROUP BY feature)
SELECT feature, train_mean, train_std, request_mean, request_std, request_count,
       CASE WHEN train_std <> 0 THEN (request_mean - train_mean) / train_std END AS smd
FROM t JOIN r USING (feature)
