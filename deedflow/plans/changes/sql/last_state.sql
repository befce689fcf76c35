-- uses: all_states = table_states $1 $2
-- The table $1 after all of the staged rows $2.
SELECT * EXCLUDE (step) FROM all_states WHERE step = (SELECT coalesce(max(step), 0) FROM $2)
