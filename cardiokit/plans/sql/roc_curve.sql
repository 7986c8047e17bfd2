s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM usable WHERE split = 'test' GROUP BY ALL),
c AS (SELECT model, score, sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY model) AS p, sum(neg) OVER (PARTITION BY model) AS n FROM s),
t AS (SELECT *, lag(tp) OVER (PARTITION BY model ORDER BY score DESC) AS tp_prev,
             lead(tp) OVER (PARTITION BY model ORDER BY score DESC) AS tp_next,
             lag(fp) OVER (PARTITION BY model ORDER BY score DESC) AS fp_prev,
             lead(fp) OVER (PARTITION BY model ORDER BY score DESC) AS fp_next
      FROM c WHERE p > 0 AND n > 0),
k AS (SELECT * FROM t WHERE NOT (tp_prev IS NOT NULL AND tp_next IS NOT NULL
                                 AND tp_next - tp = tp - tp_prev AND fp_next - fp = fp - fp_prev)),
pts AS (SELECT model, row_number() OVER (PARTITION BY model ORDER BY score DESC) AS point, score AS threshold,
               tp, fp, p, n FROM k
        UNION ALL SELECT DISTINCT model, 0, 'inf'::DOUBLE, 0, 0, p, n FROM k)
SELECT model, point::INT AS point, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, fp / n AS fpr, tp / p AS tpr
FROM pts
