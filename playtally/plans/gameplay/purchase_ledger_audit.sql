SELECT run_id, event_id, user_id, expected_number, spent::DOUBLE AS running_spend,
    len([t FOR t IN [5, 15, 30, 50, 100, 200, 500, 1000, 2000, 5000] IF t <= spent])::INT
        AS expected_vip,
    vip_level = expected_vip AS vip_ok,
    (purchase_number = expected_number AND is_first_purchase = (expected_number = 1)) IS TRUE
        AS sequence_ok
FROM (
    SELECT *, row_number() OVER history AS expected_number, sum(dollars) OVER history AS spent
    FROM unique_log WHERE is_purchase
    WINDOW history AS (PARTITION BY run_id, user_id ORDER BY event_timestamp, event_id)
)
