-- uses: monthly_merge, facts = facts_of monthly_merge
SELECT * FROM facts
