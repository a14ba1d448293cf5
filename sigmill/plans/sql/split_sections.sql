-- Answer sections at the literal separator, empty ones kept, numbered from 0.
WITH answers AS (
    SELECT request_id, replied_at,
           string_split(CASE WHEN contains(reply, 'SUCCESS:')
                             THEN reverse(split_part(reverse(reply), reverse('SUCCESS:'), 1))
                             ELSE reply END, '###') AS parts
    FROM chat_replies
    WHERE reply IS NOT NULL
)
SELECT request_id, replied_at, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS section_no,
       unnest(parts) AS section
FROM answers
