-- uses: int_property_transactions
SELECT * FROM int_property_transactions WHERE price > 0 AND date_of_transfer <= DATE '2027-01-01'
