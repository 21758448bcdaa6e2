"""DuckDB SQL equivalents of the ``training_logs`` queries."""

_NUMBER_PATTERN = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)"
_LINE_END_PATTERN = r"[\s\v]*$"
_CORRECT_TOTAL_PATTERN = "' correct: ([0-9]{1,9}) total: ([0-9]{1,9}) '"
_EVALUATION_PATTERN = rf"' epoch: ([0-9]{{1,9}}) target: ([^\s\v]+) val_loss: ({_NUMBER_PATTERN}) acc: ({_NUMBER_PATTERN}){_LINE_END_PATTERN}'"

LOSS_LINES = f"""(
SELECT *, row_number() OVER (PARTITION BY experiment_id, run_no ORDER BY line_no) - 1 AS step FROM (
    SELECT DISTINCT *,
           try_cast(regexp_extract(line, ' loss: ([+-]?{_NUMBER_PATTERN}(?:[eE][+-]?[0-9]+)?){_LINE_END_PATTERN}', 1) AS DOUBLE) AS loss,
           try_cast(regexp_extract(line, ' epoch: ([0-9]{{1,9}}) ', 1) AS INT) AS epoch
    FROM training_logs WHERE contains(line, 'batch'))
WHERE isfinite(loss))"""

_EVALUATIONS = f"""(
SELECT DISTINCT experiment_id, run_no, line_no, regexp_extract(line, {_EVALUATION_PATTERN}, 1)::INT AS epoch,
       regexp_extract(line, {_EVALUATION_PATTERN}, 2) AS target, regexp_extract(line, {_EVALUATION_PATTERN}, 3)::DOUBLE AS loss,
       regexp_extract(line, {_EVALUATION_PATTERN}, 4)::DOUBLE AS accuracy
FROM training_logs WHERE regexp_matches(line, {_EVALUATION_PATTERN}))"""

LOSS_CURVE_COMPARISON = f"""
WITH curves AS {LOSS_LINES}
SELECT experiment_id, run_no, step, baseline_loss, loss
FROM (SELECT experiment_id, step, loss AS baseline_loss FROM curves WHERE run_no = 1)
JOIN (SELECT DISTINCT experiment_id, run_no FROM training_logs WHERE run_no != 1) USING (experiment_id)
LEFT JOIN curves USING (experiment_id, run_no, step)
"""

RUNNING_BATCH_METRICS = f"""
SELECT experiment_id, run_no, line_no, epoch, avg(loss) OVER so_far AS running_loss,
       sum(try_cast(regexp_extract(line, {_CORRECT_TOTAL_PATTERN}, 1) AS INT)) OVER so_far
           / nullif(sum(try_cast(regexp_extract(line, {_CORRECT_TOTAL_PATTERN}, 2) AS INT)) OVER so_far, 0) AS running_accuracy
FROM {LOSS_LINES} WHERE epoch IS NOT NULL WINDOW so_far AS (PARTITION BY experiment_id, run_no, epoch ORDER BY line_no)
"""

BEST_CHECKPOINTS = f"""
WITH saves AS (
    SELECT * FROM {_EVALUATIONS} QUALIFY accuracy > coalesce(max(accuracy) OVER (
        PARTITION BY experiment_id, run_no, target ORDER BY line_no
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)),
bests AS (SELECT experiment_id, run_no, now.line_no, max(past.accuracy) AS best
          FROM saves now JOIN saves past USING (experiment_id, run_no) WHERE past.line_no <= now.line_no
          GROUP BY experiment_id, run_no, now.line_no, past.target)
SELECT experiment_id, run_no, line_no, epoch, target, accuracy, sum(best) AS best_sum,
       line_no = max(line_no) OVER (PARTITION BY experiment_id, run_no, target) AS is_final
FROM saves JOIN bests USING (experiment_id, run_no, line_no)
GROUP BY experiment_id, run_no, line_no, epoch, target, accuracy
"""

EARLY_STOPPING_EPOCHS = f"""
WITH epochs AS (SELECT experiment_id, run_no, target, epoch, arg_max(loss, line_no) AS loss
                FROM {_EVALUATIONS} GROUP BY ALL),
marked AS (SELECT *,
           coalesce(loss < min(loss) OVER (run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS better
           FROM epochs WINDOW run AS (PARTITION BY experiment_id, run_no, target ORDER BY epoch)),
waits AS (SELECT *, NOT bool_or(better) OVER (
              PARTITION BY experiment_id, run_no, target ORDER BY epoch ROWS 49 PRECEDING) AS stalled FROM marked),
kept AS (SELECT * FROM waits QUALIFY epoch <= coalesce(
             min(epoch) FILTER (stalled) OVER (PARTITION BY experiment_id, run_no, target), epoch))
SELECT experiment_id, run_no, target, bool_or(stalled) AS stopped, max(epoch) AS stop_epoch,
       max(epoch) FILTER (better) AS best_epoch, min(loss) AS best_loss
FROM kept GROUP BY ALL
"""
