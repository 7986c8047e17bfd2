m AS (SELECT feature, target, count(*) AS n, stddev_samp(value) AS s, min(value) AS lo, max(value) AS hi
      FROM long GROUP BY feature, target),
bw AS (SELECT m.*, CASE WHEN m.n >= 2 THEN greatest(1.059 * least(s, (q.q3 - q.q1) / 1.349) * pow(m.n, -0.2),
                                                     0.01 * (hi - lo)) END AS h
       FROM m JOIN q USING (feature, target)),
grid AS (SELECT feature, target, n, h, point,
                CASE WHEN n >= 2 AND h > 0 THEN lo - 2 * h + point * (hi - lo + 4 * h) / 99 END AS x
         FROM bw, (SELECT unnest(range(0, 100)) AS point)),
dens AS (SELECT g.feature, g.target, g.point,
                sum(exp(-0.5 * ((g.x - l.value) / g.h) ** 2))
                  / (any_value(g.n) * any_value(g.h) * sqrt(2 * pi())) AS density
         FROM grid g JOIN long l USING (feature, target) WHERE g.x IS NOT NULL
         GROUP BY g.feature, g.target, g.point)
SELECT g.feature, g.target, g.point::INT AS point, g.x, d.density
FROM grid g LEFT JOIN dens d USING (feature, target, point)
