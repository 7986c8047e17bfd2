SELECT model, threshold, tn, fp, fn, tp, accuracy, "precision", recall, f1, auc FROM metrics
