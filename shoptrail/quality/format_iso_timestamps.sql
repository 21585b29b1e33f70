-- DuckDB: payment times in one form.
WITH lines AS (
    SELECT Line_ID AS line_id, Paid_At AS paid_at, coalesce(Paid_At, '') = '' AS is_empty,
           if(regexp_full_match(Paid_At, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                                         || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'),
              TRY_CAST(left(Paid_At, 19) AS TIMESTAMP), NULL) AS clock
    FROM order_details
)
SELECT line_id, paid_at, if(is_empty, '2023-08-01 00:00:00', strftime(clock, '%Y-%m-%d %H:%M:%S')) AS formatted,
       CASE WHEN is_empty THEN 'defaulted' WHEN clock IS NULL THEN 'invalid' ELSE 'parsed' END AS status
FROM lines
