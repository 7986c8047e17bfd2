wide AS (SELECT max(accuracy) FILTER (WHERE model = 'ann') AS a1, max(accuracy) FILTER (WHERE model = 'svm') AS s1,
                max("precision") FILTER (WHERE model = 'ann') AS a2, max("precision") FILTER (WHERE model = 'svm') AS s2,
                max(recall) FILTER (WHERE model = 'ann') AS a3, max(recall) FILTER (WHERE model = 'svm') AS s3,
                max(f1) FILTER (WHERE model = 'ann') AS a4, max(f1) FILTER (WHERE model = 'svm') AS s4,
                max(auc) FILTER (WHERE model = 'ann') AS a5, max(auc) FILTER (WHERE model = 'svm') AS s5
         FROM metrics),
long AS (SELECT 1 AS position, 'accuracy' AS metric, a1 AS ann, s1 AS svm FROM wide
         UNION ALL SELECT 2, 'precision', a2, s2 FROM wide
         UNION ALL SELECT 3, 'recall', a3, s3 FROM wide
         UNION ALL SELECT 4, 'f1', a4, s4 FROM wide
         UNION ALL SELECT 5, 'auc', a5, s5 FROM wide)
SELECT position, metric, ann, svm,
       CASE WHEN ann IS NOT NULL AND (svm IS NULL OR ann > svm) THEN 'ANN' ELSE 'SVM' END AS winner
FROM long
