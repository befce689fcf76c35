-- uses: facts = facts_of price_paid_raw
SELECT * FROM facts
