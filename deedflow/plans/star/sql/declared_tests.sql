SELECT model, test, unnest(column_names) AS column_name
FROM (VALUES
    ('stg_price_paid', 'not_null', ['transaction_id', 'price', 'date_of_transfer']),
    ('stg_price_paid', 'unique', ['transaction_id']),
    ('stg_price_paid', 'accepted_values',
        ['property_type', 'old_new', 'duration', 'ppd_category_type', 'record_status']),
    ('int_property_transactions', 'not_null', ['transaction_id', 'price', 'date_of_transfer',
        'transaction_year', 'transaction_month', 'transaction_month_start']),
    ('int_property_transactions', 'unique', ['transaction_id']),
    ('int_property_transactions', 'positive', ['price']),
    ('int_property_transactions', 'not_future', ['date_of_transfer']),
    ('dim_property', 'not_null', ['property_key']),
    ('dim_property', 'unique', ['property_key']),
    ('dim_date', 'not_null', ['date_day']),
    ('dim_date', 'unique', ['date_day']),
    ('fact_property_transactions', 'not_null',
        ['transaction_id', 'property_key', 'date_of_transfer', 'price']),
    ('fact_property_transactions', 'unique', ['transaction_id']),
    ('fact_property_transactions', 'relationships', ['property_key', 'date_of_transfer'])
) tests (model, test, column_names)
