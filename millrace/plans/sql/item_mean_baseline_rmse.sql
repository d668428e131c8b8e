-- Held-out ratings (hash of '42:user:movie' at or above 0.8) scored by the movie's training mean.
WITH fields AS (
    SELECT source_file, string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, '::') AS f FROM rating_lines
), parsed AS (
    SELECT source_file, len(f) AS n,
           CASE WHEN regexp_matches(trim(f[1]), '^[+-]?[0-9]+\z') THEN TRY_CAST(trim(f[1]) AS BIGINT) END AS user_id,
           CASE WHEN regexp_matches(trim(f[2]), '^[+-]?[0-9]+\z') THEN TRY_CAST(trim(f[2]) AS BIGINT) END AS movie_id,
           CASE WHEN regexp_matches(trim(f[3]), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z') AND isfinite(TRY_CAST(trim(f[3]) AS DOUBLE)) THEN TRY_CAST(trim(f[3]) AS DOUBLE) END AS rating,
           CASE WHEN regexp_matches(trim(f[4]), '^[+-]?[0-9]+\z') THEN TRY_CAST(trim(f[4]) AS BIGINT) END AS rated_at
    FROM fields
), valid AS (
    SELECT * FROM parsed
    WHERE n >= 4 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
      AND rated_at IS NOT NULL
), split AS (
    SELECT *, ('0x' || substr(md5('42:' || user_id::VARCHAR || ':' || movie_id::VARCHAR), 1, 8))::BIGINT
              / 4294967296.0 AS u
    FROM valid
), means AS (
    SELECT movie_id, avg(rating) AS prediction FROM split WHERE u < 0.8 GROUP BY movie_id
), scored AS (
    SELECT s.rating, m.prediction FROM split s LEFT JOIN means m USING (movie_id) WHERE s.u >= 0.8
)
SELECT count(prediction) AS rows, count(*) - count(prediction) AS dropped,
       sqrt(avg(power(rating - prediction, 2))) AS rmse
FROM scored
