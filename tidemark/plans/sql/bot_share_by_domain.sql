-- Events, distinct editors and bot share per domain.
SELECT domain, count(*) AS events, count(DISTINCT user_text) AS editors,
       CASE WHEN count(user_is_bot) > 0
            THEN CAST(count(*) FILTER (WHERE user_is_bot) AS DOUBLE) / count(user_is_bot) END AS bot_share
FROM ({_flat_events})
GROUP BY ALL
