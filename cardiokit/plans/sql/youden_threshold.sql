s AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM usable WHERE split = 'validation' GROUP BY ALL),
c AS (SELECT model, score,
             sum(pos) OVER (PARTITION BY model ORDER BY score DESC) AS tp,
             sum(neg) OVER (PARTITION BY model ORDER BY score DESC) AS fp,
             sum(pos) OVER (PARTITION BY model) AS p, sum(neg) OVER (PARTITION BY model) AS n FROM s),
pts AS (SELECT model, score, tp, fp, p, n FROM c WHERE p > 0 AND n > 0
        UNION ALL SELECT DISTINCT model, 'inf'::DOUBLE, 0, 0, p, n FROM c WHERE p > 0 AND n > 0),
best AS (SELECT *, row_number() OVER (PARTITION BY model
                    ORDER BY tp::HUGEINT * n - fp::HUGEINT * p DESC, score DESC) AS rk FROM pts)
SELECT model, tp / p - fp / n AS j, greatest(least(score, 0.75), 0.15) AS threshold FROM best WHERE rk = 1
