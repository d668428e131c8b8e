-- First five specimens by id (repeats count as rows).
SELECT specimen_id, species FROM specimens ORDER BY specimen_id LIMIT 5
