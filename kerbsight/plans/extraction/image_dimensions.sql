-- The format and size that each picture's header states. Offsets count hex digits, two per byte.
WITH RECURSIVE pictures AS (
    SELECT file_name, file_name[:-5] AS image_id, hex(content) AS digits
    FROM image_files
    WHERE file_name[-4:] IN ('.png', '.jpg')
),
jpeg_segments AS (
    SELECT file_name, digits[5:] AS rest FROM pictures WHERE digits[:4] = 'FFD8'
    UNION ALL
    SELECT file_name,
           CASE WHEN rest[3:4] = 'FF' THEN rest[3:]
                WHEN regexp_full_match(rest[3:4], '01|D[0-8]') THEN rest[5:]
                ELSE rest[5 + 2 * try_cast('0x' || rest[5:8] AS INTEGER):] END
    FROM jpeg_segments
    WHERE rest[:2] = 'FF' AND length(rest) >= 8 AND NOT regexp_full_match(rest[3:4], 'C[0-35-79ABDEF]|00|D9|DA')
),
sizes AS (
    SELECT file_name, 'jpeg' AS image_format,
           try_cast('0x' || rest[15:18] AS BIGINT) AS image_width,
           try_cast('0x' || rest[11:14] AS BIGINT) AS image_height
    FROM jpeg_segments
    WHERE regexp_matches(rest, '^FFC[0-35-79ABDEF].{14}')
    UNION ALL
    SELECT file_name, 'png', try_cast('0x' || digits[33:40] AS BIGINT), try_cast('0x' || digits[41:48] AS BIGINT)
    FROM pictures
    WHERE regexp_matches(digits, '^89504E470D0A1A0A.{8}49484452.{16}')
)
SELECT file_name, image_id, image_format, image_width, image_height, image_format IS NOT NULL AS readable
FROM pictures
LEFT JOIN (FROM sizes WHERE image_width > 0 AND image_height > 0) USING (file_name)
