-- uses: class_means
SELECT importance_rank, feature, header_name, benign_rows, benign_mean, malicious_mean
FROM class_means
WHERE importance_rank <= 10
