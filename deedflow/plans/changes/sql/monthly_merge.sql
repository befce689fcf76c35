-- uses: staged_changes, final_table = last_state price_paid_raw staged_changes
SELECT * FROM final_table
