-- Shared table expression: each request's earliest received row; ties on the
-- arrival time go to the smallest remaining values, NULL first.
first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY received_at NULLS FIRST, site_id NULLS FIRST,
                                          submitted_at NULLS FIRST, age NULLS FIRST, sex NULLS FIRST,
                                          cp NULLS FIRST, trestbps NULLS FIRST, chol NULLS FIRST,
                                          fbs NULLS FIRST, restecg NULLS FIRST, thalach NULLS FIRST,
                                          exang NULLS FIRST, oldpeak NULLS FIRST, slope NULLS FIRST,
                                          ca NULLS FIRST, thal NULLS FIRST) AS rn
    FROM score_requests) WHERE rn = 1)
