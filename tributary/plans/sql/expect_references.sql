-- Whether each row's doctor, hospital and medication exist in silver.
SELECT source_system, landing_file, visit_id,
    EXISTS (SELECT 1 FROM doctor_master d WHERE d.source_system = t.source_system AND d.doctor_id = t.doctor_id) AS doctor_exists,
    EXISTS (SELECT 1 FROM hospital_master h WHERE h.source_system = t.source_system AND h.hospital_id = t.hospital_id) AS hospital_exists,
    EXISTS (SELECT 1 FROM medication_master m WHERE m.source_system = t.source_system AND m.medication_name = t.medication_name) AS medication_exists
FROM typed t
