WITH RECURSIVE traits AS (
    SELECT DISTINCT email, unnest([
        'email ' || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        CASE WHEN regexp_matches(phone, '[1-9]') THEN 'phone ' || regexp_replace(phone, '[^0-9]', '', 'g') END
    ]) AS trait
    FROM customer_landing
    WHERE email IS NOT NULL
), links AS (
    SELECT DISTINCT a.email, b.email AS other FROM traits a JOIN traits b USING (trait)
), reachable AS (
    FROM links
    UNION
    SELECT reachable.email, links.other FROM reachable JOIN links ON links.email = reachable.other
)
SELECT reachable.email, min(other) AS cluster_email, count(*) AS cluster_size,
    count(customer_trusted.email) BETWEEN 1 AND count(*) - 1 AS mixed_consent
FROM reachable LEFT JOIN customer_trusted ON customer_trusted.email = other
GROUP BY reachable.email
