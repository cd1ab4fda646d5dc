-- Each patient with the newest episode (ties to the greatest id) and the episode count.
WITH ranked AS (
    SELECT paciente_pseudo_id, id, fecha_ingreso, motivo,
           row_number() OVER (PARTITION BY paciente_pseudo_id
                              ORDER BY fecha_ingreso DESC, id DESC) AS rn,
           count(*) OVER (PARTITION BY paciente_pseudo_id) AS n
    FROM episodes
)
SELECT p.pseudo_id, r.id AS episode_id, r.fecha_ingreso, r.motivo,
       coalesce(r.n, 0) AS episode_count
FROM patients p
LEFT JOIN ranked r ON r.paciente_pseudo_id = p.pseudo_id AND r.rn = 1
