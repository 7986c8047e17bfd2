SELECT feature, target, n::BIGINT AS n, q1, median, q3, lower_whisker, upper_whisker FROM whiskers
