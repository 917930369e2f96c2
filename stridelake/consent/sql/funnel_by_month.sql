WITH dated AS (
    SELECT *, date_trunc('month', epoch_ms(min(registrationdate) OVER (PARTITION BY email)))::DATE AS registration_month
    FROM customer_landing
    WHERE email IS NOT NULL
)
SELECT registration_month,
    count(DISTINCT email) AS customers,
    count(DISTINCT email) FILTER (WHERE sharewithresearchasofdate IS NOT NULL) AS research_customers,
    count(DISTINCT email) FILTER (WHERE sharewithpublicasofdate IS NOT NULL) AS public_customers,
    count(DISTINCT email) FILTER (WHERE sharewithfriendsasofdate IS NOT NULL) AS friends_customers,
    count(DISTINCT email) FILTER (WHERE email IN (SELECT email FROM customers_curated)) AS curated_customers,
    count(DISTINCT email) FILTER (WHERE email IN (SELECT accelerometer_user FROM matches)) AS training_customers
FROM dated
GROUP BY registration_month
