-- Shared table expression: distinct hold-out score rows with a label and a real score.
usable AS (
  SELECT DISTINCT record_id, model, split, label, score FROM holdout_scores
  WHERE label IS NOT NULL AND score IS NOT NULL AND NOT isnan(score))
