-- uses: surviving_boxes
SELECT * EXCLUDE (setting, max_iou, rival_class, det_rank) FROM surviving_boxes
