-- Class text after the last comma; 0 when it is exactly 'R', else 1.
WITH c AS (SELECT string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',')[-1] AS class_text FROM sonar_lines)
SELECT class_text, CAST(CASE WHEN class_text = 'R' THEN 0 ELSE 1 END AS BIGINT) AS label FROM c
