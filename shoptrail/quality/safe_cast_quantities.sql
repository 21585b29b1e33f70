-- DuckDB: hand-typed quantities as whole numbers.
WITH lines AS (
    SELECT Line_ID AS line_id, Quantity AS quantity_text, trim(Quantity, E' \t\n\f\r' || chr(11)) AS bare
    FROM order_details
)
SELECT line_id, quantity_text, if(regexp_full_match(bare, '[+-]?[0-9]+'), TRY_CAST(bare AS BIGINT), NULL) AS quantity,
       quantity IS NULL AND quantity_text IS NOT NULL AS cast_failed
FROM lines
