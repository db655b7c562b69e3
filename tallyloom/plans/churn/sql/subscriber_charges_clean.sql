SELECT line_no, customer_id, total_charges, was_filled FROM {{cleaned_subscribers}}
