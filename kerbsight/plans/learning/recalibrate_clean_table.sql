-- uses: label_classes = wider_classes, fit_class_heights
WITH objects AS (
    SELECT c.*,
           if(class = 'None', NULL, coalesce(fitted_height_m, MAP {'Car': 1.5, 'Truck': 3.0}[class], 1.7)) AS class_height_m,
           if(class = 'None', NULL, fitted_height_m IS NOT NULL) AS height_fitted
    FROM clean_objects c LEFT JOIN fit_class_heights USING (class)
)
SELECT * REPLACE (
    if(fx != 0 AND bbox_height > 0, class_height_m * fx / bbox_height, fallback_distance_m) AS fallback_distance_m
)
FROM objects
