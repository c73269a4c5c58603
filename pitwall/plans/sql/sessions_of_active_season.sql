-- Sessions of the grand prix whose season is flagged active.
SELECT id, grand_prix_id, session_type, session_datetime, status FROM race_sessions
WHERE grand_prix_id IN (
  SELECT gp.id FROM grand_prix gp JOIN seasons s ON s.id = gp.season_id WHERE s.is_active = true)
