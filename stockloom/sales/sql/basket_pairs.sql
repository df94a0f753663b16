-- Item pairs by brute force: every basket joined to itself.
WITH members AS (
    SELECT DISTINCT company, (store_no, terminal_no, transaction_no) AS basket, item_no
    FROM load_pos_sale
    WHERE quantity < 0 AND item_no IS NOT NULL
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY company, item_no) AS item_baskets,
           count(DISTINCT basket) OVER (PARTITION BY company) AS all_baskets
    FROM members
)
SELECT company, a.item_no AS item_a, b.item_no AS item_b, count(*) AS pair_baskets,
       a.item_baskets AS a_baskets, b.item_baskets AS b_baskets,
       count(*) * a.all_baskets / (a.item_baskets * b.item_baskets) AS lift
FROM counted a JOIN counted b USING (company, basket)
WHERE a.item_no < b.item_no
GROUP BY company, a.item_no, b.item_no, a.item_baskets, b.item_baskets, a.all_baskets
HAVING count(*) >= 3
