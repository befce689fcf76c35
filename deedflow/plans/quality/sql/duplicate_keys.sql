-- uses: duplicate_id_conflicts
SELECT transaction_id, transaction_count FROM duplicate_id_conflicts
