WITH e AS (SELECT age::DECIMAL(24, 6) AS age, trestbps::DECIMAL(24, 6) AS trestbps, chol::DECIMAL(24, 6) AS chol,
                  thalach::DECIMAL(24, 6) AS thalach,
                  CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak::VARCHAR::DECIMAL(24, 6) END AS oldpeak
           FROM heart_rows),
long AS (SELECT * FROM (UNPIVOT e ON age, trestbps, chol, thalach, oldpeak INTO NAME feature VALUE value)
         WHERE value IS NOT NULL),
widths AS (SELECT (m * 10::DECIMAL(38, 12) ** k)::DECIMAL(38, 12) AS w
           FROM (SELECT unnest([1, 2, 5]) AS m), (SELECT unnest(range(-6, 16)) AS k)),
span AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM long GROUP BY feature),
pick AS (SELECT feature, min(w) AS w FROM span, widths
         WHERE floor(hi / w) - floor(lo / w) + 1 <= 22 GROUP BY feature)
SELECT l.feature, (floor(l.value / p.w) * p.w)::DOUBLE AS bin_start,
       (floor(l.value / p.w) * p.w + p.w)::DOUBLE AS bin_end, count(*)::BIGINT AS count
FROM long l JOIN pick p USING (feature) GROUP BY ALL
