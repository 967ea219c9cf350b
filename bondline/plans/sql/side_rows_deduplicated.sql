-- Side uploads with exact duplicate rows removed.
SELECT DISTINCT result_on, site, pl_desc, var_id, result FROM side_readings
