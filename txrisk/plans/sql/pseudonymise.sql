-- Raw transactions with customer and device ids replaced by the hex SHA-256 of
-- salt || '|' || value, for the default salt 'txrisk'; nulls stay null.
SELECT transaction_id, sha256('txrisk' || '|' || customer_id) AS customer_id, merchant_id, amount, currency, country,
       channel, sha256('txrisk' || '|' || device_id) AS device_id, timestamp, label, scenario_type, dataset_source
FROM txn_raw
