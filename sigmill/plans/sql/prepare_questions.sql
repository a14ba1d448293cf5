-- Accepted questions quoted; missing or empty ones get the error text.
SELECT request_id,
       coalesce(length(question) > 0, false) AS accepted,
       CASE WHEN length(question) > 0 THEN '"' || question || '"' END AS prompt,
       CASE WHEN coalesce(length(question) > 0, false) THEN NULL
            ELSE 'You submitted an empty question. Submit a valid one!' END AS error
FROM chat_questions
