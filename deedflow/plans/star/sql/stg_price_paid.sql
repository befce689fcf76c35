-- uses: cleaned_raw = cleaned_rows price_paid_raw
SELECT * FROM cleaned_raw
