-- Species labels by falling frequency over distinct specimens, ties by label.
WITH s AS (SELECT specimen_id, any_value(species) AS species FROM specimens GROUP BY specimen_id),
c AS (SELECT species AS label, count(*) AS frequency FROM s WHERE species IS NOT NULL GROUP BY species)
SELECT label, frequency,
       CAST(row_number() OVER (ORDER BY frequency DESC, label ASC) - 1 AS INTEGER) AS index
FROM c
