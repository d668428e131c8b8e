-- Movie pairs liked (rating >= 4) by at least ceil(10%) of users with any valid line.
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
), likes AS (
    SELECT DISTINCT user_id, movie_id FROM valid WHERE rating >= 4
), users AS (
    SELECT count(DISTINCT user_id) AS u FROM valid
), likers AS (
    SELECT movie_id, count(*) AS n FROM likes GROUP BY movie_id
), pairs AS (
    SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, count(*) AS both_
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
    GROUP BY 1, 2
)
SELECT movie_a, movie_b, both_ AS "both", both_ / u AS support,
       both_ * u / (la.n * lb.n) AS lift
FROM pairs, users, likers la, likers lb
WHERE la.movie_id = movie_a AND lb.movie_id = movie_b AND both_ >= ceil(0.1 * u)
