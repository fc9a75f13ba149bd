SELECT run_id, scope, count(*) FILTER (kept) AS players,
    avg(d1::INT) FILTER (kept) AS d1_rate, avg(d7::INT) FILTER (kept) AS d7_rate,
    avg(paid::INT) FILTER (kept) AS conversion_rate,
    sum(if(kept, spend, 0))::DOUBLE AS revenue, avg(spend::DOUBLE) FILTER (kept) AS arpu
FROM (SELECT *, unnest(['all', 'clean']) AS scope, unnest([true, NOT bad]) AS kept FROM batched)
GROUP BY ALL
