SELECT (row_number() OVER (ORDER BY sum(amount) DESC, employee_id))::INTEGER AS rank_no,
    employee_id, employee_firstname, employee_lastname, employee_title,
    sum(amount)::DECIMAL(18, 2) AS revenue
FROM ${described_sales} WHERE employee_is_current
GROUP BY 2, 3, 4, 5 QUALIFY rank_no <= 10
