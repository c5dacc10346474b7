-- One row per distinct report and decoded value, with the value's text and why it is or is not usable.
WITH layout(field, source, value_at, quality_at, marks, bad_qualities, is_number) AS (
    VALUES ('wnd_speed', 'wnd', -2, -1, ['9999'], ['3', '7'], true),
        ('cig_cavoc', 'cig', -1, 1, ['9'], [], false),
        ('vis_distance', 'vis', 1, 2, ['999999'], ['3', '7'], true),
        ('tmp_temp', 'tmp', 1, -1, ['+9999'], ['3', '7'], true),
        ('dew_temp', 'dew', 1, -1, ['+9999'], ['3', '7'], true),
        ('slp_pressure', 'slp', 1, -1, ['99999'], ['3', '7'], true),
        ('precipitation', 'aa1', -3, -1, ['9999'], ['3', '7'], true),
        ('snow', 'aj1', 1, 3, ['9999'], ['3', '7'], true),
        ('weather_observation', 'at1', -3, -1, [], ['3', '7'], false),
        ('cloud_coverage', 'ga1', 1, 2, ['99', '9', '10'], ['3', '7'], true),
        ('cloud_base_height', 'ga1', -2, -1, ['+99999'], ['3', '7'], true),
        ('ground_surface', 'ia1', 1, -1, ['99'], ['3'], false),
        ('altimeter_set', 'ma1', 1, 2, ['99999'], ['3', '7'], true)
), coded AS (
    SELECT obs_id, source, CASE source WHEN 'ga1' THEN split(code, ',')[:4] ELSE split(code, ',') END AS pieces
    FROM (SELECT DISTINCT obs_id, wnd, cig, vis, tmp, dew, slp, aa1, aj1, at1, ga1, ia1, ma1 FROM weather)
    UNPIVOT INCLUDE NULLS (code FOR source IN (wnd, cig, vis, tmp, dew, slp, aa1, aj1, at1, ga1, ia1, ma1))
)
SELECT obs_id, field, pieces[greatest(least(value_at, len(pieces)), -len(pieces))] AS reading,
    CASE
        WHEN coalesce(reading, '') = '' THEN 'absent'
        WHEN list_contains(marks, reading) THEN 'marked_missing'
        WHEN list_contains(bad_qualities, pieces[greatest(least(quality_at, len(pieces)), -len(pieces))])
            THEN 'bad_quality'
        WHEN is_number AND NOT regexp_full_match(reading, '[+-]?\d{1,9}') THEN 'not_numeric'
        ELSE 'usable'
    END AS verdict
FROM coded JOIN layout USING (source)
