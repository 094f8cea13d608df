-- Ids other than the unknown member's are open, and null here.
WITH combinations AS (
    SELECT transaction_payment_method AS junk_payment_method,
        transaction_currency_paid AS junk_currency_paid,
        transaction_sales_channel AS junk_sales_channel,
        transaction_shipment_status AS junk_shipment_status
    FROM ce_transactions
    UNION
    SELECT 'n. a.', 'n. a.', 'n. a.', 'n. a.'
)
SELECT CASE WHEN junk_payment_method = 'n. a.' AND junk_currency_paid = 'n. a.'
    AND junk_sales_channel = 'n. a.' AND junk_shipment_status = 'n. a.'
    THEN -1 END AS junk_surr_id, *
FROM combinations
