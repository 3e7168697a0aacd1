-- Rows, distinct surrogate ids and collisions of the card gold rows; the id
-- is a hash of (Time, Amount, V1, V2), so distinct ids are distinct tuples.
-- Needs the view card_gold.
SELECT count(*) AS total_rows, count(DISTINCT (Time, Amount, V1, V2)) AS distinct_ids,
       count(*) - count(DISTINCT (Time, Amount, V1, V2)) AS collisions
FROM card_gold
