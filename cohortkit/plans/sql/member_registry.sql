-- One row per enrolled customer: earliest join date and number of enrolment rows.
SELECT customer_id, MIN(join_date) AS join_date, CAST(COUNT(*) AS BIGINT) AS enrolments
FROM memberships WHERE customer_id IS NOT NULL GROUP BY customer_id
