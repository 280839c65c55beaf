-- Customer dimension with the 'city, state' label.
SELECT *, customer_city || ', ' || customer_state AS customer_location FROM c_customers
