-- Every room's timeline of unavailability in a run.
SELECT run_id, propertycode, functionroomid, strftime(starts, '%Y-%m-%dT%H:%M:%S') AS period_start,
    strftime(ends, '%Y-%m-%dT%H:%M:%S') AS period_end, source_periods
FROM merged_periods
