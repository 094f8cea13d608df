SELECT employee_id, employee_firstname, employee_lastname,
    sum(transaction_sale_amount)::DECIMAL(18, 2) AS revenue
FROM ce_transactions JOIN ${employees_public} USING (employee_id)
WHERE store_branch_state = 'Ny' GROUP BY ALL
