-- partial: batch_id and content_hash values are open
SELECT * EXCLUDE (landing_file) FROM canonical
