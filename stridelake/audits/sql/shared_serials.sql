WITH counted AS (
    SELECT serialnumber, count(DISTINCT email) AS landing_emails,
        (SELECT count(email) FROM customer_trusted WHERE serialnumber = listed.serialnumber) AS trusted_holders,
        (SELECT count(*) FROM customers_curated WHERE serialnumber = listed.serialnumber) AS curated_holders,
        (SELECT count(*) FROM step_trainer_landing WHERE serialnumber = listed.serialnumber) AS device_rows
    FROM customer_landing AS listed
    WHERE serialnumber IS NOT NULL
    GROUP BY serialnumber
)
SELECT *, device_rows * greatest(curated_holders - 1, 0) AS surplus_rows FROM counted WHERE landing_emails > 1
