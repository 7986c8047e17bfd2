WITH v AS (
  SELECT request_id, 'age' AS feature, age::DOUBLE AS before, greatest(least(age, 77), 29)::DOUBLE AS after FROM first
  UNION ALL SELECT request_id, 'trestbps', trestbps, greatest(least(trestbps, 200), 94) FROM first
  UNION ALL SELECT request_id, 'chol', chol, greatest(least(chol, 564), 126) FROM first
  UNION ALL SELECT request_id, 'thalach', thalach, greatest(least(thalach, 202), 71) FROM first
  UNION ALL SELECT request_id, 'oldpeak', oldpeak, greatest(least(oldpeak, 6.2), 0.0) FROM first
            WHERE NOT isnan(oldpeak))
SELECT request_id, feature, before, after FROM v WHERE before IS NOT NULL AND before <> after
