-- Seeded 70/30 split of distinct specimen ids by the MD5 of '42:<id>'.
SELECT specimen_id,
       CASE WHEN ('0x' || substr(md5('42:' || specimen_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.7
            THEN 'train' ELSE 'test' END AS part
FROM (SELECT DISTINCT specimen_id FROM specimens)
