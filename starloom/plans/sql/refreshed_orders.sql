-- What a refresh counts: the delta of new customers, and the whole history of known ones who changed.
FROM ($flagged_orders)
QUALIFY in_delta OR (datamart_rows > 0 AND bool_or(in_delta) OVER (PARTITION BY customer_id))
