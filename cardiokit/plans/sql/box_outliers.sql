SELECT l.record_id, l.feature, l.target, l.value
FROM long l JOIN whiskers w USING (feature, target)
WHERE l.value < w.lower_whisker OR l.value > w.upper_whisker
