-- Per run: last improving epoch, its F1, epochs since, and the patience-5 stop epoch.
WITH h AS (SELECT DISTINCT ON (run_id, epoch) * FROM training_history),
marked AS (
    SELECT *,
           val_f1_macro IS NOT NULL
             AND (max(val_f1_macro) OVER w_prev IS NULL
                  OR val_f1_macro > max(val_f1_macro) OVER w_prev) AS improves,
           row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS pos
    FROM h
    WINDOW w_prev AS (PARTITION BY run_id ORDER BY epoch
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), counted AS (
    SELECT *,
           pos - coalesce(max(CASE WHEN improves THEN pos END) OVER (
               PARTITION BY run_id ORDER BY epoch
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS since
    FROM marked
)
SELECT run_id, count(*)::INTEGER AS epochs,
       max(CASE WHEN improves THEN epoch END)::INTEGER AS best_epoch,
       max(CASE WHEN improves THEN val_f1_macro END) AS best_val_f1,
       (max(epoch) - max(CASE WHEN improves THEN epoch END))::INTEGER AS since_improvement,
       min(CASE WHEN phase = 'finetune' AND since >= 5 THEN epoch END)::INTEGER AS stop_epoch
FROM counted
GROUP BY run_id
