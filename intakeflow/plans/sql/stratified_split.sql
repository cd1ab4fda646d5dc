-- 70/15/15 split within each target class, ordered by the seeded MD5 hash then key.
WITH hashed AS (
    SELECT sample_id, target,
           ('0x' || substr(md5('split:' || sample_id::VARCHAR), 1, 8))::BIGINT AS h
    FROM triage_dataset
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY h, sample_id) - 1 AS rk,
           count(*) OVER (PARTITION BY target) AS n
    FROM hashed
)
SELECT sample_id, target,
       CASE WHEN rk < (70 * n) // 100 THEN 'train'
            WHEN rk < (70 * n) // 100 + (15 * n) // 100 THEN 'val'
            ELSE 'test' END AS split
FROM ranked
