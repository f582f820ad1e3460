-- Events, bot events and commented events per domain, stream and hour.
SELECT domain, stream, date_trunc('hour', timestamp) AS hour, count(*) AS events,
       count(*) FILTER (WHERE user_is_bot) AS bot_events, count(*) FILTER (WHERE comment) AS with_comment
FROM ({_flat_events})
GROUP BY ALL
