-- Decisions with the deployed service's wiring. Needs the view service_decisions.
SELECT * EXCLUDE (rid) FROM service_decisions
