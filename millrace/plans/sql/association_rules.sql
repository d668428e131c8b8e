-- Rules X -> y from frequent sets (support 1%) with confidence at least 15%.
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
), total AS (
    SELECT count(*) AS n FROM b
), split AS (
    SELECT items, freq, unnest(items) AS consequent FROM sets WHERE len(items) >= 2
), rules AS (
    SELECT list_filter(s.items, lambda z: z <> s.consequent) AS antecedent, s.consequent, s.freq AS f_all,
           a.freq AS f_ante, c.freq AS f_cons
    FROM split s JOIN sets a ON a.items = list_filter(s.items, lambda z: z <> s.consequent)
                 JOIN sets c ON c.items = [s.consequent]
), kept AS (
    SELECT antecedent, consequent, f_all / f_ante AS confidence,
           (f_all / f_ante) / (f_cons / (SELECT n FROM total)) AS lift, f_all / (SELECT n FROM total) AS support
    FROM rules WHERE f_all / f_ante >= 0.15
)
SELECT antecedent, consequent, confidence, lift, support FROM kept
