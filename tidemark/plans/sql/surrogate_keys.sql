-- Each distinct ticket id with the next key after 1000, in id order.
SELECT ticket_id, 1000 + row_number() OVER (ORDER BY ticket_id) AS ticket_key
FROM (SELECT DISTINCT ticket_id FROM ticket WHERE ticket_id IS NOT NULL)
