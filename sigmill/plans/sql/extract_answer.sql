-- Text after the last success marker of each reply, or the whole reply.
SELECT request_id, replied_at,
       coalesce(contains(reply, 'SUCCESS:'), false) AS has_marker,
       CASE WHEN contains(reply, 'SUCCESS:')
            THEN reverse(split_part(reverse(reply), reverse('SUCCESS:'), 1))
            ELSE reply END AS answer
FROM chat_replies
