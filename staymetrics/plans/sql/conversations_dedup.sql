-- One row per conversation id.
SELECT DISTINCT ON (conversation_id) * FROM attendance_conversations
