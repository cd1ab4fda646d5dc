-- Balanced weight N / max(11 n_class, 1) per condition label on the training split.
WITH hashed AS (
    SELECT sample_id, target, disease_target,
           ('0x' || substr(md5('split:' || sample_id::VARCHAR), 1, 8))::BIGINT AS h
    FROM triage_dataset
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY h, sample_id) - 1 AS rk,
           count(*) OVER (PARTITION BY target) AS n
    FROM hashed
), train AS (SELECT * FROM ranked WHERE rk < (70 * n) // 100),
labels(label) AS (VALUES ('cardiopatia_aguda_sospecha'), ('ictus_sospecha'), ('cefalea_migrana'),
    ('asma_epoc_exacerbacion'), ('covid_sospecha'), ('neumonia_sospecha'),
    ('apendicitis_sospecha'), ('gastroenteritis'), ('traumatismo'), ('gripe_resfriado'),
    ('inespecifico')),
counts AS (SELECT disease_target AS label, count(*) AS rows FROM train GROUP BY 1)
SELECT l.label, coalesce(c.rows, 0) AS rows,
       (SELECT count(*) FROM train) / greatest(11 * coalesce(c.rows, 0), 1) AS weight
FROM labels l LEFT JOIN counts c USING (label)
