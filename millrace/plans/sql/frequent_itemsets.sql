-- Baskets as sets of distinct non-null items; item sets in at least ceil(1% of baskets) of
-- them, grown one item at a time from frequent sets (level-wise, counting containment).
WITH RECURSIVE b AS (
    SELECT basket_id,
           list_sort(list_distinct(list_filter(coalesce(any_value(items), []), lambda x: x IS NOT NULL))) AS items
    FROM baskets GROUP BY basket_id
), cutoff AS (
    SELECT ceil(0.01 * count(*)) AS m FROM b
), singles AS (
    SELECT i, count(*) AS freq FROM (SELECT unnest(items) AS i FROM b) GROUP BY i
    HAVING count(*) >= (SELECT m FROM cutoff)
), sets(items, freq) AS (
    SELECT [i], freq FROM singles
    UNION ALL
    SELECT c.cand, count(*)
    FROM (SELECT DISTINCT list_append(s.items, x.i) AS cand
          FROM sets s JOIN singles x ON x.i > s.items[len(s.items)]) c
    JOIN b ON list_has_all(b.items, c.cand)
    GROUP BY c.cand
    HAVING count(*) >= (SELECT m FROM cutoff)
)
SELECT items, CAST(freq AS BIGINT) AS freq FROM sets
