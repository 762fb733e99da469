SELECT model_version, split, label, support, "precision", recall, f1, accuracy, macro_f1
FROM ${class_metrics}
WHERE threshold_pct = 35
