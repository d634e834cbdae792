-- uses: export_label_lines
SELECT class_id,
       least(15, floor(16 * xc))::INTEGER AS cell_x,
       least(15, floor(16 * yc))::INTEGER AS cell_y,
       count(*) AS n_objects,
       count(*) / sum(count(*)) OVER (PARTITION BY class_id) AS share,
       avg(w) AS mean_w,
       avg(h) AS mean_h
FROM export_label_lines
GROUP BY 1, 2, 3
