-- uses: audit_apply_updates
SELECT * FROM audit_apply_updates
