-- uses: data_test_failures
SELECT
    model, test, column_name,
    if(test IN ('unique', 'accepted_values'), count(row_count), coalesce(sum(row_count), 0))::BIGINT
        AS failures,
    count(row_count) = 0 AS passed
FROM declared_tests
LEFT JOIN data_test_failures USING (model, test, column_name)
GROUP BY model, test, column_name
