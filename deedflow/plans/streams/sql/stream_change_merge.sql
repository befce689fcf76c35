-- uses: monthly_merge
SELECT * FROM monthly_merge
