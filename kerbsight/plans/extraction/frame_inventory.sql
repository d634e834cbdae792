SELECT image_id,
       coalesce(n, 0)::INTEGER AS n_images,
       labelled IS NOT NULL AS has_label,
       calibrated IS NOT NULL AS has_calib,
       CASE WHEN n IS NULL THEN 'no_image'
            WHEN has_label AND has_calib THEN 'complete'
            WHEN has_label THEN 'no_calib'
            WHEN has_calib THEN 'no_label'
            ELSE 'no_label_no_calib' END AS status
FROM (
    SELECT file_name[:-5] AS image_id, count(*) AS n FROM image_files WHERE file_name[-4:] IN ('.png', '.jpg') GROUP BY 1
)
FULL JOIN (
    SELECT file_name[:-5] AS image_id, 1 AS labelled FROM label_files WHERE file_name[-4:] = '.txt'
) USING (image_id)
FULL JOIN (
    SELECT file_name[:-5] AS image_id, 1 AS calibrated FROM calib_files WHERE file_name[-4:] = '.txt'
) USING (image_id)
