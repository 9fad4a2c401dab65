-- Every position of every run's code list, with the items of the other lists there.
WITH positions AS (
    SELECT *, generate_subscripts(string_split(property_code, ','), 1) AS place FROM export_runs
)
SELECT run_id, place, string_split(property_code, ',')[place] AS propertycode,
    string_split(uuid, ',')[place] AS uuid, string_split(sync_type, ',')[place] AS sync_type
FROM positions
