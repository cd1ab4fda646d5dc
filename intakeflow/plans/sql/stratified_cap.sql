-- At most 1000 listed image files per label, by the seeded MD5 hash then path.
WITH listed AS (
    SELECT path,
           CASE regexp_extract(path, '(?:^|/)(COVID|Normal|Lung_Opacity|Viral Pneumonia)/images/', 1)
                WHEN 'COVID' THEN 'COVID-19' WHEN 'Normal' THEN 'Sana'
                ELSE 'Neumonía' END AS class_target
    FROM xray_files
    WHERE regexp_extract(path, '(?:^|/)(COVID|Normal|Lung_Opacity|Viral Pneumonia)/images/', 1) <> ''
      AND regexp_matches(path, '(?i)\.(png|jpg|jpeg)$')
      AND NOT regexp_matches(path, '(^|/)masks(/|$)')
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY class_target
        ORDER BY ('0x' || substr(md5('cap:' || path), 1, 8))::BIGINT, path) AS rn
    FROM listed
)
SELECT path, class_target FROM ranked WHERE rn <= 1000
