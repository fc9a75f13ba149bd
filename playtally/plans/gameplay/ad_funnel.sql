WITH ads AS (
    SELECT run_id, event_name, coalesce(placement, '') AS placement, ad_network FROM unique_log
),
offered AS (
    SELECT run_id, placement, count(*) AS offers
    FROM ads WHERE event_name = 'ad_opportunity' GROUP BY ALL
)
SELECT run_id, placement, coalesce(ad_network, '') AS ad_network,
    coalesce(offers, 0) AS placement_opportunities,
    count(*) FILTER (event_name = 'ad_started') AS started,
    count(*) FILTER (event_name = 'ad_completed') AS completed,
    count(*) FILTER (event_name = 'ad_skipped') AS skipped,
    started / offers AS start_rate, completed / nullif(started, 0) AS completion_rate,
    skipped / nullif(started, 0) AS skip_rate
FROM (SELECT * FROM ads WHERE event_name IN ('ad_started', 'ad_completed', 'ad_skipped'))
FULL JOIN offered USING (run_id, placement) GROUP BY 1, 2, 3, offers
