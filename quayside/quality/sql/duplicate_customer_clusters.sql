WITH RECURSIVE accounts AS (
    SELECT customerid, lower(trim(email, ' ')) AS email,
           regexp_replace(phone, '\D', '', 'g') AS phone
    FROM bronze_customers
    WHERE customerid IS NOT NULL
),
contacts AS (
    SELECT customerid, email AS contact FROM accounts WHERE contains(email, '@')
    UNION SELECT customerid, phone FROM accounts WHERE len(phone) >= 10
),
links AS (
    SELECT DISTINCT a.customerid AS near, b.customerid AS far
    FROM contacts AS a JOIN contacts AS b USING (contact)
),
reach(customerid, other) AS (
    SELECT customerid, customerid FROM accounts
    UNION
    SELECT customerid, far FROM reach JOIN links ON near = other
)
SELECT customerid, min(other) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY customerid
