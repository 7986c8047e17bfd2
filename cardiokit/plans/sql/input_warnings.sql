SELECT request_id, list_filter([
  CASE WHEN cp = 3 THEN 'cp' END, CASE WHEN ca >= 2 THEN 'ca' END,
  CASE WHEN thalach < 100 THEN 'thalach' END, CASE WHEN chol < 150 THEN 'chol' END,
  CASE WHEN trestbps < 95 THEN 'trestbps' END], lambda x: x IS NOT NULL) AS warnings
FROM first
