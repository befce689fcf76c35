-- uses: broken_rules
SELECT * FROM broken_rules WHERE failed_rules != ''
