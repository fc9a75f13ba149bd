SELECT run_id, cohort_date,
    count(DISTINCT user_id) FILTER (age = 0) AS day_0,
    count(DISTINCT user_id) FILTER (age = 1) AS day_1,
    count(DISTINCT user_id) FILTER (age = 2) AS day_2,
    count(DISTINCT user_id) FILTER (age = 3) AS day_3,
    count(DISTINCT user_id) FILTER (age = 4) AS day_4,
    count(DISTINCT user_id) FILTER (age = 5) AS day_5,
    count(DISTINCT user_id) FILTER (age = 6) AS day_6,
    count(DISTINCT user_id) FILTER (age = 7) AS day_7,
    count(DISTINCT user_id) FILTER (age = 8) AS day_8,
    count(DISTINCT user_id) FILTER (age = 9) AS day_9,
    count(DISTINCT user_id) FILTER (age = 10) AS day_10,
    count(DISTINCT user_id) FILTER (age = 11) AS day_11,
    count(DISTINCT user_id) FILTER (age = 12) AS day_12,
    count(DISTINCT user_id) FILTER (age = 13) AS day_13,
    count(DISTINCT user_id) FILTER (age = 14) AS day_14,
    count(DISTINCT user_id) FILTER (age = 15) AS day_15,
    count(DISTINCT user_id) FILTER (age = 16) AS day_16,
    count(DISTINCT user_id) FILTER (age = 17) AS day_17,
    count(DISTINCT user_id) FILTER (age = 18) AS day_18,
    count(DISTINCT user_id) FILTER (age = 19) AS day_19,
    count(DISTINCT user_id) FILTER (age = 20) AS day_20,
    count(DISTINCT user_id) FILTER (age = 21) AS day_21,
    count(DISTINCT user_id) FILTER (age = 22) AS day_22,
    count(DISTINCT user_id) FILTER (age = 23) AS day_23,
    count(DISTINCT user_id) FILTER (age = 24) AS day_24,
    count(DISTINCT user_id) FILTER (age = 25) AS day_25,
    count(DISTINCT user_id) FILTER (age = 26) AS day_26,
    count(DISTINCT user_id) FILTER (age = 27) AS day_27,
    count(DISTINCT user_id) FILTER (age = 28) AS day_28,
    count(DISTINCT user_id) FILTER (age = 29) AS day_29,
    count(DISTINCT user_id) FILTER (age = 30) AS day_30
FROM parsed WHERE is_session AND age BETWEEN 0 AND 30 GROUP BY 1, 2
