-- TF-IDF entries over 262,144 hash buckets, without length normalisation.
-- MurmurHash3 x86 32-bit with seed 42 over each token's UTF-8 bytes. Constants are the
-- algorithm's: c1 = 0xcc9e2d51, c2 = 0x1b873593, n = 0xe6546b64, fmix 0x85ebca6b, 0xc2b2ae35.
WITH s AS (
    SELECT sentence_id, any_value(sentence) AS sentence FROM sentences GROUP BY sentence_id
), docs AS (
    SELECT sentence_id, CASE WHEN sentence IS NULL THEN CAST([] AS VARCHAR[])
                WHEN lower(sentence) = '' THEN ['']
                WHEN regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
                ELSE regexp_split_to_array(regexp_replace(lower(sentence), '[ \t\n\x0B\f\r]+$', ''), '[ \t\n\x0B\f\r]') END AS words
    FROM s
), tokens AS (
    SELECT sentence_id, unnest(words) AS t FROM docs
), vocab AS (
    SELECT DISTINCT t FROM tokens
), bytes AS (
    SELECT t, octet_length(encode(t)) AS n,
           list_transform(range(octet_length(encode(t))),
                          lambda i: ('0x' || substr(hex(encode(t)), 2 * i + 1, 2))::HUGEINT) AS b
    FROM vocab
), blocks AS (
    SELECT t, n,
           list_transform(range(n // 4), lambda j: b[4 * j + 1] + b[4 * j + 2] * 256 + b[4 * j + 3] * 65536
                                                   + b[4 * j + 4] * 16777216) AS ks,
           list_sum(list_transform(range(n - n % 4, n),
                                   lambda i: b[i + 1] * (1::HUGEINT << (8 * (i - (n - n % 4))))))::HUGEINT AS k1
    FROM bytes
), body AS (
    SELECT t, n, k1,
           list_reduce(list_transform(ks, lambda k: (((((((k * 3432918353) % 4294967296) << 15) | (((k * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296)),
                       lambda h, k: ((((xor(h, k) << 13) | (xor(h, k) >> 19)) % 4294967296) * 5 + 3864292196)
                                    % 4294967296,
                       42::HUGEINT) AS h1
    FROM blocks
), tailed AS (
    SELECT t, xor(CASE WHEN n % 4 = 0 THEN h1 ELSE xor(h1, (((((((k1 * 3432918353) % 4294967296) << 15) | (((k1 * 3432918353) % 4294967296) >> 17)) % 4294967296) * 461845907) % 4294967296)) END, n) AS h FROM body
), fmix1 AS (
    SELECT t, (xor(h, h >> 16) * 2246822507) % 4294967296 AS h FROM tailed
), fmix2 AS (
    SELECT t, (xor(h, h >> 13) * 3266489909) % 4294967296 AS h FROM fmix1
), hashed AS (
    SELECT t, CASE WHEN xor(h, h >> 16) >= 2147483648 THEN xor(h, h >> 16) - 4294967296
                   ELSE xor(h, h >> 16) END AS signed
    FROM fmix2
), tf AS (
    SELECT sentence_id, CAST(((signed % 262144) + 262144) % 262144 AS INTEGER) AS bucket, CAST(count(*) AS DOUBLE) AS tf
    FROM tokens JOIN hashed USING (t) GROUP BY 1, 2
), idf AS (
    SELECT bucket, count(*) AS doc_freq, (SELECT count(*) FROM docs) AS num_docs,
           ln(((SELECT count(*) FROM docs) + 1.0) / (count(*) + 1.0)) AS idf
    FROM tf GROUP BY bucket
)
SELECT sentence_id, bucket, tf, tf * idf AS weight FROM tf JOIN idf USING (bucket)
