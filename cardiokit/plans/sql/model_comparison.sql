SELECT model, accuracy, "precision", recall, f1, auc,
       coalesce(accuracy = max(accuracy) OVER (), false) AS best_accuracy,
       coalesce("precision" = max("precision") OVER (), false) AS best_precision,
       coalesce(recall = max(recall) OVER (), false) AS best_recall,
       coalesce(f1 = max(f1) OVER (), false) AS best_f1,
       coalesce(auc = max(auc) OVER (), false) AS best_auc
FROM metrics
