-- uses: confusion_summary
SELECT model,
       round_even((tp + tn) / (tp + tn + fp + fn) * 1e4, 0) / 1e4 AS accuracy,
       round_even(tp / greatest(tp + fp, 1) * 1e4, 0) / 1e4 AS "precision",
       round_even(tp / greatest(tp + fn, 1) * 1e4, 0) / 1e4 AS recall,
       round_even(2 * tp / greatest(2 * tp + fp + fn, 1) * 1e4, 0) / 1e4 AS f1
FROM confusion_summary counts(model, tn, fp, fn, tp)
