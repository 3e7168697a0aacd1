-- Review-model usage of an investigation run. Needs the view review_verdicts.
SELECT count(*) AS candidates, count(*) FILTER (WHERE llm_used) AS calls, count(*) FILTER (WHERE outage) AS outages,
       count(*) FILTER (WHERE gated) AS gated, count(*) FILTER (WHERE parse_failed) AS parse_failures
FROM review_verdicts
