-- The row rules each canonical row fails, in rule order.
SELECT source_system, landing_file, visit_id,
    list_filter([
        CASE WHEN pet_name IS NULL THEN 'pet_name_not_null' END,
        CASE WHEN visit_d IS NULL THEN 'visit_date_not_null' END,
        CASE WHEN pet_id IS NULL THEN 'pet_id_not_null' END,
        CASE WHEN owner_id IS NULL THEN 'owner_id_not_null' END,
        CASE WHEN NOT coalesce(amount_d > 0, false) THEN 'invoice_amount_positive' END,
        CASE WHEN NOT (owner_email IS NULL OR contains(owner_email, '@')) THEN 'owner_email_valid' END
    ], lambda x: x IS NOT NULL) AS failed_rules
FROM typed
