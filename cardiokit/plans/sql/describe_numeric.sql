WITH e AS (SELECT age, cp, trestbps, chol, fbs, restecg, thalach, exang,
                  CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak END AS oldpeak, slope, ca, thal, target
           FROM heart_rows),
long AS (UNPIVOT e ON age, cp, trestbps, chol, fbs, restecg, thalach, exang, oldpeak, slope, ca, thal, target
         INTO NAME feature VALUE value)
SELECT feature, count(value)::BIGINT AS count, round_even(avg(value), 3) AS mean,
       round_even(stddev_samp(value), 3) AS std, round_even(min(value), 3)::DOUBLE AS min,
       round_even(quantile_cont(value, 0.25), 3) AS q25, round_even(quantile_cont(value, 0.5), 3) AS q50,
       round_even(quantile_cont(value, 0.75), 3) AS q75, round_even(max(value), 3)::DOUBLE AS max
FROM long GROUP BY feature
