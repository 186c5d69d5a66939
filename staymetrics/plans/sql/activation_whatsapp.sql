-- First WhatsApp session date per company.
SELECT company_id, 'WhatsApp' AS product, strftime(min(attendance_created_at), '%Y-%m-%d') AS activation_dt
FROM attendance_conversations
WHERE channel = 'whatsapp'
GROUP BY company_id
