SELECT (floor(age / 5) * 5)::INT AS age_bin, (floor(thalach / 10) * 10)::INT AS thalach_bin, target,
       count(*)::BIGINT AS count
FROM heart_rows WHERE age IS NOT NULL AND thalach IS NOT NULL AND target IS NOT NULL
GROUP BY ALL
