-- Distinct specimens with four non-null readings: features and the species as written.
SELECT specimen_id, any_value(measurements) AS features, any_value(species) AS label
FROM specimens
WHERE measurements IS NOT NULL AND len(measurements) = 4
  AND len(list_filter(measurements, lambda x: x IS NULL)) = 0
GROUP BY specimen_id
