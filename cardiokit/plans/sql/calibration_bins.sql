SELECT model, split, bin, bin / 10 AS bin_start, (bin + 1) / 10 AS bin_end, count(*)::BIGINT AS rows,
       avg(score) AS mean_score, avg(label::DOUBLE) AS observed_rate
FROM (SELECT *, least(greatest(floor(score * 10), 0), 9)::INT AS bin FROM usable)
GROUP BY model, split, bin
