-- Count and share of each replayed decision, largest first. Needs the view replay_decisions.
SELECT decision, count(*) AS cnt, round(count(*) / sum(count(*)) OVER (), 4) AS pct
FROM replay_decisions GROUP BY decision ORDER BY cnt DESC
