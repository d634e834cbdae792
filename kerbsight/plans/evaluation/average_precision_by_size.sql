-- uses: class_truth = sized_truth, ranked_matches = sized_matches, class_precision
SELECT run, class_id, setting AS size_band, n_truth, ap50, ap50_95 FROM class_precision
