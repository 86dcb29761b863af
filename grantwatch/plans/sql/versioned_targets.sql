SELECT *, if(regexp_full_match(left(product_version, 4), '[0-9]{1,2}(\.[0-9]+)?'),
             try_cast(left(product_version, 4) AS DECIMAL(5, 3)), NULL) AS version
FROM audit_targets
