WITH winners AS ($winning_craftsmen),
incoming AS (
    FROM winners
    UNION
    SELECT craftsman_name, craftsman_address, craftsman_birthday, craftsman_email
    FROM source_orders WHERE craftsman_name || craftsman_email IS NULL
)
SELECT craftsman_id, craftsman_id AS previous_id, if(craftsman_id IS NULL, 'inserted', 'updated') AS action,
       incoming.*, TIMESTAMP '2024-07-08 03:00:00' AS load_dttm
FROM incoming LEFT JOIN d_craftsman USING (craftsman_name, craftsman_email)
UNION ALL BY NAME
SELECT *, craftsman_id AS previous_id, 'kept' AS action
FROM d_craftsman ANTI JOIN winners USING (craftsman_name, craftsman_email)
