-- Accuracy of replayed decisions per synthetic scenario, worst first. Needs the view replay_decisions.
SELECT scenario_type, count(*) AS total,
       count(*) FILTER (WHERE (decision = 'block' AND label = 1) OR (decision = 'approve' AND label = 0)) AS correct,
       round(count(*) FILTER (WHERE (decision = 'block' AND label = 1) OR (decision = 'approve' AND label = 0))
             / count(*), 4) AS accuracy
FROM replay_decisions WHERE dataset_source = 'synthetic' GROUP BY scenario_type ORDER BY accuracy
