-- uses: surviving_boxes
SELECT *, class_id AS match_class FROM surviving_boxes WHERE det_rank <= 300
