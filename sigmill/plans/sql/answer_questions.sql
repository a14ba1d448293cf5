-- Sections of every reply to an accepted question, with the quoted prompt.
WITH accepted AS (
    SELECT request_id, '"' || question || '"' AS prompt
    FROM chat_questions WHERE length(question) > 0
),
answers AS (
    SELECT r.request_id, r.replied_at, a.prompt,
           string_split(CASE WHEN contains(r.reply, 'SUCCESS:')
                             THEN reverse(split_part(reverse(r.reply), reverse('SUCCESS:'), 1))
                             ELSE r.reply END, '###') AS parts
    FROM chat_replies r JOIN accepted a ON r.request_id = a.request_id
    WHERE r.reply IS NOT NULL
)
SELECT request_id, replied_at, prompt, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS section_no,
       unnest(parts) AS section
FROM answers
