-- The local epoch seconds, ends included, in which each report is its station's current one.
SELECT obs_id, station, epoch(report_time)::BIGINT AS valid_from, epoch(next_time)::BIGINT - 1 AS valid_to
FROM timed_reports
