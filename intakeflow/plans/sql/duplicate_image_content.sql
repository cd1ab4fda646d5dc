-- Per non-empty file: the earliest file with identical bytes, copies, oversize flag.
WITH groups AS (
    SELECT content, arg_min(path, (modification_time, path)) AS first_path, count(*) AS copies
    FROM xray_files WHERE length > 0 GROUP BY content
)
SELECT f.path, g.first_path, f.path <> g.first_path AS duplicate, g.copies,
       f.length > 10485760 AS oversize
FROM xray_files f JOIN groups g ON g.content = f.content
WHERE f.length > 0
