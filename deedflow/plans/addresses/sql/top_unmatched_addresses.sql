-- uses: unmatched_sales
SELECT postcode, paon, saon, count(*) AS transaction_count
FROM unmatched_sales
GROUP BY ALL
ORDER BY transaction_count DESC, postcode NULLS LAST, paon NULLS LAST, saon NULLS LAST
LIMIT 20
