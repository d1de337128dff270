-- Scores every available product of the category, where the job looks only at those that can win.
-- uses: _shop_lines, _fixed_products
WITH catalogue AS (
    SELECT productid, lower(category) AS category, lower(productstatus) = 'outofstock' AS stockout,
           lower(productstatus) = 'active' AND stockquantity > 0 AS available
    FROM _fixed_products
),
favourites AS (
    SELECT customerid, productid
    FROM _shop_lines JOIN catalogue USING (productid)
    WHERE available
    GROUP BY customerid, catalogue.category, productid
    QUALIFY row_number() OVER (
        PARTITION BY customerid, catalogue.category
        ORDER BY count(*) DESC, max(orderdate) DESC NULLS LAST, productid DESC) = 1
),
popular AS (
    SELECT category, productid AS substitute, count(customerid) + 1 AS fans,
           fans / sum(fans) OVER (PARTITION BY category) AS share
    FROM catalogue LEFT JOIN favourites USING (productid)
    WHERE available
    GROUP BY category, productid
),
ballots AS (
    SELECT DISTINCT customerid, wanted.productid, favourites.productid AS substitute
    FROM _shop_lines AS wanted JOIN favourites USING (customerid)
),
polls AS (
    SELECT productid, category, substitute, share, count(customerid) AS votes,
           sum(count(customerid)) OVER (PARTITION BY productid) AS turnout
    FROM catalogue JOIN popular USING (category) LEFT JOIN ballots USING (productid, substitute)
    WHERE stockout
    GROUP BY productid, category, substitute, share
),
taste AS (
    SELECT sum(votes * (votes - 1) / turnout
               + (turnout - 1) * share * (share - 2 * votes / turnout))
           / nullif(sum((turnout - 1) * share * (1 - share)), 0) AS estimate
    FROM polls
    WHERE turnout > 1
),
scored AS (
    SELECT *, (votes * trust + share * (1 - trust)) / (turnout * trust + (1 - trust)) AS score
    FROM (
        SELECT *, (SELECT least(greatest(round(estimate, 4), 0), 0.99) FROM taste) AS trust
        FROM polls
    )
)
SELECT productid AS stockout_productid,
       (row_number() OVER (PARTITION BY productid ORDER BY score DESC, substitute))::INTEGER
           AS suggestion_rank,
       substitute AS substitute_productid, category, votes, score
FROM scored
QUALIFY suggestion_rank <= 3
