SELECT count(*)::BIGINT AS rows, 13 AS features, coalesce(sum(target), 0)::BIGINT AS positives,
       count(*) FILTER (WHERE target = 0)::BIGINT AS negatives, avg(target) AS positive_rate
FROM heart_rows
