WITH attempts AS (
    SELECT *, event_name = 'stage_complete' AS won,
        row_number() OVER (
            PARTITION BY run_id, user_id, event_name, chapter, stage ORDER BY event_timestamp, event_id
        ) > 1 AS again
    FROM unique_log
    WHERE event_name IN ('stage_complete', 'stage_fail') AND chapter IS NOT NULL AND stage IS NOT NULL
)
SELECT * EXCLUDE (streaks), list_max([len(s) FOR s IN streaks]) AS longest_fail_streak,
    len(streaks[-1]) AS closing_fail_streak
FROM (
    SELECT run_id, user_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS fails,
        count(DISTINCT (chapter, stage)) FILTER (won) AS stages_cleared,
        (max([chapter, stage]) FILTER (won))[1] AS best_chapter,
        (max([chapter, stage]) FILTER (won))[2] AS best_stage,
        count(*) FILTER (won AND again AND is_first_clear) AS false_first_clears,
        string_split(string_agg(if(won, 'W', 'F'), '' ORDER BY event_timestamp, event_id), 'W')
            AS streaks
    FROM attempts GROUP BY 1, 2
)
