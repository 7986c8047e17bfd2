-- Shared table expressions: the five continuous measurements of rows with label 0 or 1,
-- long form without NULL and NaN (long), and Hazen quartiles per feature and label (q).
e AS (SELECT record_id, target, age::DOUBLE AS age, trestbps::DOUBLE AS trestbps, chol::DOUBLE AS chol,
             thalach::DOUBLE AS thalach, CASE WHEN isnan(oldpeak) THEN NULL ELSE oldpeak END AS oldpeak
      FROM heart_rows WHERE target IN (0, 1)),
long AS (SELECT * FROM (UNPIVOT e ON age, trestbps, chol, thalach, oldpeak INTO NAME feature VALUE value)
         WHERE value IS NOT NULL),
ranked AS (SELECT feature, target, value,
                  row_number() OVER (PARTITION BY feature, target ORDER BY value) AS rk,
                  count(*) OVER (PARTITION BY feature, target) AS n FROM long),
pos AS (SELECT DISTINCT feature, target, n,
               least(greatest(n * 0.25 + 0.5, 1), n) AS p1, least(greatest(n * 0.5 + 0.5, 1), n) AS p2,
               least(greatest(n * 0.75 + 0.5, 1), n) AS p3 FROM ranked),
q AS (SELECT p.feature, p.target, p.n,
             max(CASE WHEN r.rk = floor(p1) THEN r.value END)
               + (p1 - floor(p1)) * (max(CASE WHEN r.rk = ceil(p1) THEN r.value END)
                                     - max(CASE WHEN r.rk = floor(p1) THEN r.value END)) AS q1,
             max(CASE WHEN r.rk = floor(p2) THEN r.value END)
               + (p2 - floor(p2)) * (max(CASE WHEN r.rk = ceil(p2) THEN r.value END)
                                     - max(CASE WHEN r.rk = floor(p2) THEN r.value END)) AS median,
             max(CASE WHEN r.rk = floor(p3) THEN r.value END)
               + (p3 - floor(p3)) * (max(CASE WHEN r.rk = ceil(p3) THEN r.value END)
                                     - max(CASE WHEN r.rk = floor(p3) THEN r.value END)) AS q3
      FROM pos p JOIN ranked r USING (feature, target) GROUP BY p.feature, p.target, p.n, p1, p2, p3),
whiskers AS (SELECT q.feature, q.target, q.n, q.q1, q.median, q.q3,
                    min(l.value) FILTER (WHERE l.value >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
                    max(l.value) FILTER (WHERE l.value <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
             FROM q JOIN long l USING (feature, target)
             GROUP BY q.feature, q.target, q.n, q.q1, q.median, q.q3)
