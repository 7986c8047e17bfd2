WITH f AS (
  SELECT e.*, h.sex AS raw_sex,
    (coalesce(NOT (h.age BETWEEN 20 AND 80), false) OR coalesce(NOT (h.cp BETWEEN 0 AND 3), false)
     OR coalesce(NOT (h.trestbps BETWEEN 94 AND 200), false) OR coalesce(NOT (h.chol BETWEEN 126 AND 564), false)
     OR coalesce(NOT (h.fbs BETWEEN 0 AND 1), false) OR coalesce(NOT (h.restecg BETWEEN 0 AND 2), false)
     OR coalesce(NOT (h.thalach BETWEEN 71 AND 202), false) OR coalesce(NOT (h.exang BETWEEN 0 AND 1), false)
     OR coalesce(NOT (e.oldpeak BETWEEN 0.0 AND 6.2), false) OR coalesce(NOT (h.slope BETWEEN 0 AND 2), false)
     OR coalesce(NOT (h.ca BETWEEN 0 AND 3), false) OR coalesce(NOT (h.thal BETWEEN 0 AND 2), false)
     OR coalesce(NOT (h.target BETWEEN 0 AND 1), false)) AS ood,
    (e.age IS NULL OR e.sex IS NULL OR e.cp IS NULL OR e.trestbps IS NULL OR e.chol IS NULL OR e.fbs IS NULL
     OR e.restecg IS NULL OR e.thalach IS NULL OR e.exang IS NULL OR e.oldpeak IS NULL OR e.slope IS NULL
     OR e.ca IS NULL OR e.thal IS NULL OR e.target IS NULL) AS incomplete
  FROM encoded e JOIN heart_rows h USING (record_id))
SELECT source_file, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE raw_sex IS NULL OR raw_sex NOT IN ('male', 'female'))::BIGINT AS bad_sex_rows,
       count(*) FILTER (WHERE incomplete)::BIGINT AS incomplete_rows,
       count(*) FILTER (WHERE ood)::BIGINT AS out_of_domain_rows,
       count(DISTINCT CASE WHEN NOT incomplete THEN (age, sex, cp, trestbps, chol, fbs, restecg, thalach, exang,
             oldpeak, slope, ca, thal, target) END)::BIGINT AS distinct_rows
FROM f GROUP BY source_file
