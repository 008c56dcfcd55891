WITH RECURSIVE tidy AS (
    SELECT customer_id AS id, lower(trim(email_address, ' ')) AS email,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM current_customers
), linked AS (
    SELECT a.id AS one, b.id AS other FROM tidy a JOIN tidy b USING (email) WHERE email LIKE '%@%'
    UNION
    SELECT a.id, b.id FROM tidy a JOIN tidy b USING (digits)
    WHERE length(digits) >= 7 AND digits NOT LIKE '%0000000'
), reached(customer_id, member) AS (
    SELECT id, id FROM tidy
    UNION
    SELECT customer_id, other FROM reached JOIN linked ON one = member
)
SELECT customer_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY customer_id
