-- The direct track's products with standardized categories.
SELECT * REPLACE (
           ifnull(MAP {
               'local crafts': 'Local Crafts',
               'health & beauty': 'Health & Beauty',
               'automotive parts (old)': 'Automotive Parts'
           }[lower(trim(category, ' '))], trim(category, ' ')) AS category
       )
FROM direct_products
