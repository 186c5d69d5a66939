-- First web-chat session date of companies with more than one distinct web-chat session.
SELECT company_id, 'bot' AS product, strftime(min(attendance_created_at), '%Y-%m-%d') AS activation_dt
FROM attendance_conversations
WHERE channel = 'chat_web'
GROUP BY company_id
HAVING count(DISTINCT attendance_id) > 1
