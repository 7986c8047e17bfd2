SELECT model, threshold, accuracy, "precision", recall, f1, auc FROM metrics
