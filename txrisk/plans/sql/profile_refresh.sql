-- Current profile per customer: its latest snapshot with null list elements dropped.
SELECT customer_id, p.tx_count_24h, list_filter(p.usual_countries, lambda x: x IS NOT NULL) AS usual_countries,
       list_filter(p.known_devices, lambda x: x IS NOT NULL) AS known_devices, updated_at
FROM (SELECT customer_id, arg_max_null({'tx_count_24h': tx_count_24h, 'usual_countries': usual_countries,
                                        'known_devices': known_devices}, updated_at) AS p,
             max(updated_at) AS updated_at
      FROM customer_profiles WHERE customer_id IS NOT NULL GROUP BY 1)
