WITH d AS (SELECT request_id, count(*) AS deliveries FROM score_requests GROUP BY request_id),
q AS (
  SELECT f.site_id, d.deliveries,
         f.received_at > f.submitted_at + INTERVAL 1 HOUR AS late,
         (age IS NULL OR cp IS NULL OR trestbps IS NULL OR chol IS NULL OR fbs IS NULL OR restecg IS NULL
          OR thalach IS NULL OR exang IS NULL OR oldpeak IS NULL OR isnan(oldpeak) OR slope IS NULL
          OR ca IS NULL OR thal IS NULL) AS incomplete,
         (coalesce(NOT (age BETWEEN 29 AND 77), false) OR coalesce(NOT (trestbps BETWEEN 94 AND 200), false)
          OR coalesce(NOT (chol BETWEEN 126 AND 564), false) OR coalesce(NOT (thalach BETWEEN 71 AND 202), false)
          OR coalesce(NOT isnan(oldpeak) AND NOT (oldpeak BETWEEN 0.0 AND 6.2), false)) AS clamped,
         (coalesce(cp = 3, false) OR coalesce(ca >= 2, false) OR coalesce(thalach < 100, false)
          OR coalesce(chol < 150, false) OR coalesce(trestbps < 95, false)) AS warned
  FROM first f JOIN d USING (request_id))
SELECT site_id, count(*)::BIGINT AS requests, sum(deliveries)::BIGINT AS deliveries,
       count(*) FILTER (WHERE late)::BIGINT AS late_requests,
       count(*) FILTER (WHERE incomplete)::BIGINT AS incomplete_requests,
       count(*) FILTER (WHERE clamped)::BIGINT AS clamped_requests,
       count(*) FILTER (WHERE warned)::BIGINT AS warned_requests
FROM q GROUP BY site_id
