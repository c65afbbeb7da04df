-- needs: support_tickets, support_messages
SELECT date_trunc('month', opened_at)::DATE AS opened_month, channel, count(*) AS tickets,
       count(reply) AS replied, count(resolution) AS resolved,
       list(reply ORDER BY reply)[(replied + 1) // 2] AS median_reply_seconds,
       list(resolution ORDER BY resolution)[(resolved + 1) // 2] AS median_resolution_seconds,
       avg(rating) AS avg_rating
FROM (
    SELECT *, CASE WHEN closed_at >= opened_at THEN date_diff('second', opened_at, closed_at) END AS resolution,
           date_diff('second', opened_at, (
               SELECT min(sent_at) FROM support_messages m
               WHERE m.ticket_id = t.ticket_id AND sender = 'agent' AND sent_at >= t.opened_at)) AS reply
    FROM support_tickets t
    WHERE opened_at IS NOT NULL
)
GROUP BY opened_month, channel
