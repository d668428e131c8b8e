-- Unlabelled points: the first two TAB fields as finite numbers; later fields ignored.
WITH fields AS (
    SELECT string_split(trim(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END), chr(9)) AS f FROM point_lines
), parsed AS (
    SELECT len(f) AS n, CASE WHEN regexp_matches(trim(f[1]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z') AND isfinite(TRY_CAST(trim(f[1]) AS DOUBLE)) THEN TRY_CAST(trim(f[1]) AS DOUBLE) END AS x0, CASE WHEN regexp_matches(trim(f[2]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z') AND isfinite(TRY_CAST(trim(f[2]) AS DOUBLE)) THEN TRY_CAST(trim(f[2]) AS DOUBLE) END AS x1 FROM fields
)
SELECT [x0, x1] AS features FROM parsed WHERE n >= 2 AND x0 IS NOT NULL AND x1 IS NOT NULL
