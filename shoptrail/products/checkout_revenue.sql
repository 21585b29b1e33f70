-- DuckDB: paid revenue shared among the SKUs of each checkout.
WITH lines AS (
    SELECT transaction_id, item_sku, greatest(coalesce(max(item_price::HUGEINT * item_quantity), 0), 0) AS weight,
           max(transaction_revenue_currency) AS revenue
    FROM transactions
    WHERE transaction_id IS NOT NULL AND event_action IS DISTINCT FROM 'Add to Cart'
    GROUP BY ALL
), shares AS (
    SELECT item_sku, coalesce(max(revenue) OVER checkout, 0)
                     * coalesce(weight / nullif(sum(weight) OVER checkout, 0), 1 / count(*) OVER checkout) AS share
    FROM lines
    WINDOW checkout AS (PARTITION BY transaction_id)
)
SELECT item_sku, count(*) AS checkouts, sum(share) AS paid_revenue FROM shares GROUP BY ALL
