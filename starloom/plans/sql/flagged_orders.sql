-- The orders, with whether they changed since the watermark and how many datamart rows their customer has.
SELECT o.*, changed_at > ($watermark) AS in_delta, coalesce(stored, 0) AS datamart_rows
FROM ($orders) o
LEFT JOIN (SELECT customer_id, count(*) AS stored FROM customer_report_datamart GROUP BY ALL) USING (customer_id)
