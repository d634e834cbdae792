-- uses: frame_inventory, export_contents
SELECT 'images_found' AS stage, count(*) AS n FROM image_dimensions
UNION ALL SELECT 'complete_images', coalesce(sum(n_images), 0)::BIGINT FROM frame_inventory WHERE status = 'complete'
UNION ALL SELECT 'clean_images', count(DISTINCT file_name) FROM clean_objects
UNION ALL SELECT 'clean_rows', count(*) FROM clean_objects
UNION ALL SELECT 'empty_frames', count(*) FROM clean_objects WHERE class = 'None'
UNION ALL SELECT 'labels_loaded', count(*) FROM clean_objects WHERE class IN ('Car', 'Pedestrian', 'Cyclist')
UNION ALL SELECT 'train_images', count(*) - (count(*) + 4) // 5 FROM export_contents
UNION ALL SELECT 'val_images', (count(*) + 4) // 5 FROM export_contents
UNION ALL SELECT 'missing_images', count(*) FROM export_contents WHERE status = 'missing_image'
UNION ALL SELECT 'clashing_images', count(*) FROM export_contents WHERE status = 'name_clash'
UNION ALL SELECT 'written_images', count(*) FROM export_contents WHERE status = 'written'
