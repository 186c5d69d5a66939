-- The merged bookings snapshot: one row per reservation id.
SELECT DISTINCT ON (id) * FROM reservations
