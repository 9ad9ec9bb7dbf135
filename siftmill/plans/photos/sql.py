"""DuckDB reference queries for the photo jobs that do not decode images, run against views named after the inputs."""

DISH_CODES = """
SELECT class_name, (row_number() OVER (ORDER BY class_name) - 1)::INT AS class_code
FROM food_manifest WHERE source_file = 'train' AND class_name IS NOT NULL GROUP BY class_name"""

ENCODED_MANIFEST = f"""
SELECT row_no, class_name, class_code FROM food_manifest LEFT JOIN ({DISH_CODES}) USING (class_name)
WHERE source_file = 'train'"""

RESOLVED_MANIFEST = """
SELECT row_no, source_file, image_id, file_name IS NOT NULL AS found, octet_length(content) AS n_bytes
FROM food_manifest LEFT JOIN food_images ON image_id = file_name"""
