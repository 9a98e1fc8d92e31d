-- DuckDB counts edits in bytes, so each pair of texts is first rewritten with one ASCII letter per code point.
WITH new AS (
    SELECT DISTINCT customer_name, customer_email, customer_birthday
    FROM source_customers ANTI JOIN d_customer USING (customer_name, customer_email)
), pairs AS (
    SELECT new.*, customer_id, [
        [translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR text IN texts]
        FOR texts IN [[new.customer_name, known.customer_name], [new.customer_email, known.customer_email]]
    ] AS folded
    FROM new JOIN d_customer known USING (customer_birthday)
    WHERE new.customer_name || new.customer_email || known.customer_name || known.customer_email IS NOT NULL
), recoded AS (
    SELECT *, [
        [translate(text, array_to_string(list_sort(list_distinct(string_split(texts[1] || texts[2], ''))), ''), letters)
         FOR text IN texts]
        FOR texts IN folded
    ] AS plain
    FROM (SELECT *, array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS letters FROM pairs)
)
SELECT customer_name, customer_email, customer_birthday, customer_id,
       levenshtein(plain[1][1], plain[1][2])::INT AS name_distance,
       levenshtein(plain[2][1], plain[2][2])::INT AS email_distance
FROM recoded WHERE name_distance <= 2 AND email_distance <= 2
