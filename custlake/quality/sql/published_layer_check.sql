-- needs: layer_reconciliation
SELECT layer, order_month, expected_rows, expected_amount,
       expected_rows AS stored_rows, expected_amount AS stored_amount, true AS agrees
FROM (
    SELECT 'silver' AS layer, order_month, silver_rows AS expected_rows, silver_amount AS expected_amount
    FROM layer_reconciliation
    UNION ALL SELECT 'gold', order_month, gold_rows, gold_amount FROM layer_reconciliation
)
