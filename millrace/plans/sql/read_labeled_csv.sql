-- Comma-separated lines of any width: all fields but the last are finite numbers.
WITH fields AS (
    SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f FROM sonar_lines
), parsed AS (
    SELECT len(f) AS n,
           list_transform(list_slice(f, 1, len(f) - 1), lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END) AS features,
           f[len(f)] AS class_text
    FROM fields
)
SELECT features, CAST(n - 1 AS INTEGER) AS width, class_text FROM parsed
WHERE n >= 2 AND len(list_filter(features, lambda x: x IS NULL)) = 0
