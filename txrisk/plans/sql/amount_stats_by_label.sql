-- Amount statistics per label of the card gold rows. Needs the view card_gold.
SELECT label, count(*) AS cnt, round(min(Amount), 2) AS min_amount, round(avg(Amount), 2) AS avg_amount,
       round(max(Amount), 2) AS max_amount, round(stddev_samp(Amount), 2) AS std_amount,
       round(quantile_cont(Amount, 0.5), 2) AS median_amount
FROM card_gold GROUP BY label
