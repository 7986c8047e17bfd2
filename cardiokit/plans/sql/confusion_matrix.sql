SELECT model, 0 AS actual, 0 AS predicted, tn AS count FROM metrics
UNION ALL SELECT model, 0, 1, fp FROM metrics
UNION ALL SELECT model, 1, 0, fn FROM metrics
UNION ALL SELECT model, 1, 1, tp FROM metrics
