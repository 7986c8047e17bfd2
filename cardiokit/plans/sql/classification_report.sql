r AS (SELECT model, tp, fp, fn, tn, tp + fp + fn + tn AS total, tn + fp AS s0, tp + fn AS s1,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1_1,
             CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0,
             CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0,
             CASE WHEN 2 * tn + fn + fp > 0 THEN 2 * tn / (2 * tn + fn + fp) ELSE 0 END AS f1_0,
             CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) ELSE 0 END AS acc
      FROM cm),
w AS (SELECT *, CASE WHEN total > 0 THEN (p0 * s0 + p1 * s1) / total ELSE 0 END AS wp,
             CASE WHEN total > 0 THEN (r0 * s0 + r1 * s1) / total ELSE 0 END AS wr,
             CASE WHEN total > 0 THEN (f1_0 * s0 + f1_1 * s1) / total ELSE 0 END AS wf FROM r)
SELECT model, '0' AS row_label, round_even(p0, 4) AS "precision", round_even(r0, 4) AS recall,
       round_even(f1_0, 4) AS f1, s0::BIGINT AS support FROM w
UNION ALL SELECT model, '1', round_even(p1, 4), round_even(r1, 4), round_even(f1_1, 4), s1::BIGINT FROM w
UNION ALL SELECT model, 'accuracy', round_even(acc, 4), round_even(acc, 4), round_even(acc, 4), total::BIGINT FROM w
UNION ALL SELECT model, 'macro avg', round_even((p0 + p1) / 2, 4), round_even((r0 + r1) / 2, 4),
                 round_even((f1_0 + f1_1) / 2, 4), total::BIGINT FROM w
UNION ALL SELECT model, 'weighted avg', round_even(wp, 4), round_even(wr, 4), round_even(wf, 4), total::BIGINT FROM w
