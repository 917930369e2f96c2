WITH records AS (
    SELECT * EXCLUDE (landedat), count(*) AS copies FROM customer_landing WHERE email IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT *, sharewithresearchasofdate IS NOT NULL AS consenting,
        rank() OVER (PARTITION BY email, consenting ORDER BY registrationdate NULLS FIRST) AS place
    FROM records
)
SELECT email, sum(copies)::BIGINT AS record_count, count(*) AS distinct_records,
    sum(copies * consenting::INTEGER)::BIGINT AS consenting_records, count(DISTINCT serialnumber) AS distinct_serials,
    count(*) FILTER (WHERE consenting AND place = 1) AS tied_winners
FROM ranked
GROUP BY email
HAVING record_count > 1
