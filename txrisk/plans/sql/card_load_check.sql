-- Rows per class of the raw card table.
SELECT Class, count(*) AS n_rows FROM card_raw GROUP BY Class
