-- Repeated column names dropped: the export itself.
SELECT * FROM hospital_d_export
