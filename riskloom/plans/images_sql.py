"""DuckDB reference query for the image index."""

IMAGE_INDEX = r"""
WITH images AS (
    SELECT file_path, split_part(file_path, '/', 1) AS split,
        split_part(file_path, '/', 2) AS class_name,
        coalesce(octet_length(file_bytes), 0) AS n_bytes
    FROM image_files
    WHERE regexp_matches(file_path, '^(train|test)/[^/]+/')
        AND regexp_matches(lower(file_path), '\.(jpe?g|png|ppm|bmp|pgm|tiff?|webp)$')),
classes AS (
    SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_index
    FROM images WHERE split = 'train' GROUP BY class_name)
SELECT file_path, split, class_name, class_index, n_bytes,
    if(split = 'test', NULL, ntile(5) OVER (PARTITION BY split, class_name ORDER BY file_path))::INT
        AS fold
FROM images LEFT JOIN classes USING (class_name)"""
