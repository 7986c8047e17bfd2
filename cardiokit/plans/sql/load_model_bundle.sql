WITH shapes AS (
  SELECT * FROM (VALUES ('scaler_mean', 1, 13), ('scaler_scale', 1, 13), ('ann_w1', 13, 32), ('ann_b1', 1, 32),
                        ('ann_w2', 32, 16), ('ann_b2', 1, 16), ('ann_w3', 16, 1), ('ann_b3', 1, 1),
                        ('svm_intercept', 1, 1)) t(tensor, r, c)),
kernel_shapes AS (
  SELECT * FROM (VALUES ('linear', 'svm_coef', 1, 13), ('rbf', 'svm_support', NULL, 13),
                        ('rbf', 'svm_dual', NULL, 1)) t(svm_kernel, tensor, r, c)),
want AS (SELECT b.bundle_id, s.tensor, s.r, s.c FROM bundles b, shapes s WHERE b.svm_kernel IN ('linear', 'rbf')
         UNION ALL
         SELECT b.bundle_id, k.tensor, k.r, k.c FROM bundles b JOIN kernel_shapes k USING (svm_kernel)),
stats AS (SELECT bundle_id, tensor, count(*) AS cells, count(DISTINCT (i, j)) AS distinct_cells,
                 min(i) AS min_i, max(i) AS max_i, min(j) AS min_j, max(j) AS max_j,
                 count(*) FILTER (WHERE value IS NULL OR isnan(value) OR isinf(value)) AS bad_values,
                 count(*) FILTER (WHERE value <= 0) AS non_positive
          FROM bundle_weights GROUP BY bundle_id, tensor),
support AS (SELECT bundle_id, max_i + 1 AS m FROM stats WHERE tensor = 'svm_support'),
checked AS (
  SELECT w.bundle_id, w.tensor,
         coalesce(s.cells IS NOT NULL AND coalesce(w.r, p.m) >= 1
                  AND s.cells = coalesce(w.r, p.m) * w.c AND s.distinct_cells = s.cells
                  AND s.min_i >= 0 AND s.max_i < coalesce(w.r, p.m) AND s.min_j >= 0 AND s.max_j < w.c
                  AND s.bad_values = 0 AND (w.tensor <> 'scaler_scale' OR s.non_positive = 0), false) AS ok
  FROM want w LEFT JOIN support p USING (bundle_id)
  LEFT JOIN stats s ON s.bundle_id = w.bundle_id AND s.tensor = w.tensor),
failing AS (SELECT bundle_id, list(tensor) FILTER (WHERE NOT ok) AS bad FROM checked GROUP BY bundle_id),
problems AS (
  SELECT b.bundle_id, b.svm_kernel,
         list_sort(coalesce(f.bad, []::VARCHAR[])
                   || CASE WHEN b.svm_kernel = 'rbf' AND NOT coalesce(b.svm_gamma > 0 AND NOT isinf(b.svm_gamma)
                                                                       AND NOT isnan(b.svm_gamma), false)
                           THEN ['svm_gamma'] ELSE []::VARCHAR[] END
                   || CASE WHEN NOT coalesce(b.ann_threshold BETWEEN 0 AND 1 AND b.svm_threshold BETWEEN 0 AND 1, false)
                           THEN ['threshold'] ELSE []::VARCHAR[] END
                   || CASE WHEN b.svm_kernel IN ('linear', 'rbf') THEN []::VARCHAR[] ELSE ['svm_kernel'] END) AS problems
  FROM bundles b LEFT JOIN failing f USING (bundle_id))
SELECT bundle_id, svm_kernel, len(problems) = 0 AS is_valid, problems FROM problems
