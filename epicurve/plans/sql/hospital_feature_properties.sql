-- One row of lower-case properties per hospital feature.
SELECT feature_id, properties.NAME AS name, properties.STATE AS state_abbrev, properties.COUNTY AS county,
       properties.TYPE AS type, properties.BEDS AS beds, properties.STATUS AS status
FROM hospital_features
