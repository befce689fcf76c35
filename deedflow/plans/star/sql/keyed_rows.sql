-- Adds the property key to the cleaned rows $1.
SELECT *, md5(
    coalesce(postcode, '_dbt_utils_surrogate_key_null_') || '-'
    || coalesce(paon, '_dbt_utils_surrogate_key_null_') || '-'
    || coalesce(saon, '_dbt_utils_surrogate_key_null_')
) AS property_key
FROM $1
