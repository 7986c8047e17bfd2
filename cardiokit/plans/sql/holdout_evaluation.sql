-- Shared table expressions: Youden thresholds on validation rows (thr), confusion counts
-- on test rows at those thresholds (cm), test AUC (test_auc) and the rounded metrics.
v_s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg
        FROM usable WHERE split = 'validation' GROUP BY ALL),
v_c AS (SELECT model, score,
               sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
               sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
               sum(pos) OVER (PARTITION BY model) AS p, sum(neg) OVER (PARTITION BY model) AS n
        FROM v_s),
v_pts AS (SELECT model, score, tp, fp, p, n FROM v_c WHERE p > 0 AND n > 0
          UNION ALL SELECT DISTINCT model, 'inf'::DOUBLE, 0, 0, p, n FROM v_c WHERE p > 0 AND n > 0),
thr AS (SELECT model, greatest(least(score, 0.75), 0.15) AS threshold FROM (
          SELECT *, row_number() OVER (PARTITION BY model
                                       ORDER BY tp::HUGEINT * n - fp::HUGEINT * p DESC, score DESC) AS rk
          FROM v_pts) WHERE rk = 1),
cm AS (SELECT t.model, any_value(t.threshold) AS threshold,
              count(*) FILTER (WHERE u.label = 0 AND u.score < t.threshold)::BIGINT AS tn,
              count(*) FILTER (WHERE u.label = 0 AND u.score >= t.threshold)::BIGINT AS fp,
              count(*) FILTER (WHERE u.label = 1 AND u.score < t.threshold)::BIGINT AS fn,
              count(*) FILTER (WHERE u.label = 1 AND u.score >= t.threshold)::BIGINT AS tp
       FROM thr t JOIN usable u ON u.model = t.model AND u.split = 'test' GROUP BY t.model),
t_s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
               count(*) FILTER (WHERE label = 0) AS neg
        FROM usable WHERE split = 'test' GROUP BY ALL),
t_r AS (SELECT *, coalesce(sum(pos + neg) OVER (PARTITION BY model ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM t_s),
test_auc AS (SELECT model, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN round_even(
                 (sum(pos * (below + (pos + neg + 1) / 2.0)) - sum(pos) * (sum(pos) + 1) / 2.0)
                 / (sum(pos) * sum(neg)), 4) END AS auc
             FROM t_r GROUP BY model),
metrics AS (
  SELECT cm.model, cm.threshold, cm.tn, cm.fp, cm.fn, cm.tp,
         round_even(CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0 END, 4) AS accuracy,
         round_even(CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END, 4) AS "precision",
         round_even(CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END, 4) AS recall,
         round_even(CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END, 4) AS f1,
         a.auc
  FROM cm LEFT JOIN test_auc a USING (model))
