-- Hospitals whose beds count: acute and critical-access types, known beds.
SELECT feature_id, properties.NAME AS name, properties.STATE AS state_abbrev, properties.COUNTY AS county,
       properties.TYPE AS type, properties.BEDS AS beds
FROM hospital_features
WHERE properties.TYPE IN ('GENERAL ACUTE CARE', 'CRITICAL ACCESS')
  AND (properties.BEDS IS NULL OR properties.BEDS <> -999)
