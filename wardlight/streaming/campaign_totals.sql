-- uses: touch_windows
SELECT campaign_id,
       count(*) AS touches,
       sum(t.events_before)::BIGINT AS events_before,
       sum(t.events_after)::BIGINT AS events_after,
       count(days_to_first_event) AS active_touches,
       avg(lift) AS avg_lift
FROM touch_windows AS t
GROUP BY ALL
