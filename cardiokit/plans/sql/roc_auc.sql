s AS (SELECT model, split, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM usable GROUP BY ALL),
r AS (SELECT *, coalesce(sum(pos + neg) OVER (PARTITION BY model, split ORDER BY score
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s),
a AS (SELECT model, split, sum(pos * (below + (pos + neg + 1) / 2.0)) AS rank_sum,
             sum(pos) AS p, sum(neg) AS n FROM r GROUP BY ALL)
SELECT model, split, p::BIGINT AS positives, n::BIGINT AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN round_even((rank_sum - p * (p + 1) / 2.0) / (p * n), 4) END AS auc
FROM a
