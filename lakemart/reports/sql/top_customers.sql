SELECT (row_number() OVER (ORDER BY sum(amount) DESC, customer_id))::INTEGER AS rank_no,
    customer_id, customer_firstname, customer_lastname, sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales} WHERE customer_is_current
GROUP BY 2, 3, 4 QUALIFY rank_no <= 5
