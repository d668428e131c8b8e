-- Slots with at most 4 distinct values are categorical: 0.0 first, then ascending values.
WITH imps AS (
    SELECT imp_id, any_value(features) AS features FROM impressions
    WHERE features IS NOT NULL AND len(features) = 4
      AND len(list_filter(features, lambda x: x IS NULL)) = 0
    GROUP BY imp_id
), cells AS (
    SELECT imp_id, CAST(generate_subscripts(features, 1) - 1 AS INTEGER) AS slot,
           unnest(features) AS value
    FROM imps
), slot_values AS (
    SELECT DISTINCT slot, value FROM cells
), categorical AS (
    SELECT slot FROM slot_values GROUP BY slot HAVING count(*) <= 4
), codes AS (
    SELECT v.slot, v.value,
           row_number() OVER (PARTITION BY v.slot ORDER BY v.value <> 0.0, v.value) - 1 AS code
    FROM slot_values v JOIN categorical USING (slot)
)
SELECT c.imp_id, c.slot, c.value, k.code IS NOT NULL AS is_categorical,
       CASE WHEN k.code IS NOT NULL THEN CAST(k.code AS DOUBLE) ELSE c.value END AS coded
FROM cells c LEFT JOIN codes k ON c.slot = k.slot AND c.value = k.value
