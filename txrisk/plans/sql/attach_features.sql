-- One row per distinct transaction id of txn_raw with its stored feature map.
-- Needs the view feature_store (feature_store.sql).
SELECT t.transaction_id, coalesce(s.features, MAP {}) AS features
FROM (SELECT DISTINCT transaction_id FROM txn_raw WHERE transaction_id IS NOT NULL) t
LEFT JOIN feature_store s USING (transaction_id)
