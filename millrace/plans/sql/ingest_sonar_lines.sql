-- Sonar lines with exactly 61 fields, the first 60 finite numbers; label 0 for exactly 'R'.
WITH fields AS (
    SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f FROM sonar_lines
), parsed AS (
    SELECT len(f) AS n,
           list_transform(list_slice(f, 1, 60), lambda x: CASE WHEN regexp_matches(trim(x), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z') AND isfinite(TRY_CAST(trim(x) AS DOUBLE)) THEN TRY_CAST(trim(x) AS DOUBLE) END) AS readings,
           f[61] AS class_text
    FROM fields
)
SELECT readings, class_text, CAST(CASE WHEN class_text = 'R' THEN 0 ELSE 1 END AS BIGINT) AS label
FROM parsed WHERE n = 61 AND len(list_filter(readings, lambda x: x IS NULL)) = 0
