-- uses: class_means
-- In feature order: benign means, importance ranks, and `goal`, the mean of targeted features only.
SELECT
    model_id, list(benign_mean ORDER BY position) AS means, list(importance_rank ORDER BY position) AS ranks,
    list(CASE WHEN importance_rank <= 10 THEN benign_mean END ORDER BY position) AS goal
FROM class_means
GROUP BY model_id
