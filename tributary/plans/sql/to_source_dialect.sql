-- Renamed to canonical and back: the export itself.
SELECT * FROM hospital_c_export
