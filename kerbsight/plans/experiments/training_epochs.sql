-- uses: run_artifacts
WITH lines AS (
    SELECT run, line_no,
           list_transform(string_split(line, ','), lambda f: trim(f, ' ' || chr(9) || chr(11) || chr(12))) AS fields
    FROM (
        SELECT run, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(content, '\r\n|\r|\n') AS parts FROM run_artifacts)
        WHERE is_chosen AND kind = 'log'
    )
),
picked AS (
    SELECT run, l.line_no,
           list_transform(
               ['epoch', 'time', 'train/box_loss', 'train/cls_loss', 'train/dfl_loss', 'metrics/precision(B)',
                'metrics/recall(B)', 'metrics/mAP50(B)', 'metrics/mAP50-95(B)', 'val/box_loss', 'val/cls_loss',
                'val/dfl_loss', 'lr/pg0', 'lr/pg1', 'lr/pg2'],
               lambda name: l.fields[list_position(h.fields, name)]
           ) AS texts,
           list_transform(texts, lambda t: if(
               regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE)),
               try_cast(t AS DOUBLE), NULL
           )) AS v
    FROM lines l JOIN (FROM lines WHERE line_no = 1) h USING (run)
    WHERE len(l.fields) = len(h.fields)
)
SELECT run, v[1]::INTEGER AS epoch, v[2] AS time_s, v[3] AS train_box_loss, v[4] AS train_cls_loss,
       v[5] AS train_dfl_loss, v[6] AS precision, v[7] AS recall, v[8] AS map50, v[9] AS map50_95,
       v[10] AS val_box_loss, v[11] AS val_cls_loss, v[12] AS val_dfl_loss,
       v[13] AS lr_pg0, v[14] AS lr_pg1, v[15] AS lr_pg2
FROM picked
WHERE regexp_full_match(texts[1], '\d{1,9}')
QUALIFY line_no = max(line_no) OVER (PARTITION BY run, v[1])
