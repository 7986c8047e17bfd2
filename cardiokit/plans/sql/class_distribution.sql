WITH c AS (SELECT target, count(*) AS n FROM heart_rows WHERE target IS NOT NULL GROUP BY target)
SELECT (row_number() OVER (ORDER BY n DESC, target))::INT AS rank, target,
       CASE WHEN target = 0 THEN 'Sehat (0)' WHEN target = 1 THEN 'Sakit Jantung (1)' END AS label,
       n::BIGINT AS count, n / sum(n) OVER () AS share
FROM c
