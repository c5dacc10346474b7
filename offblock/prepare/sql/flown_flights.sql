-- The records known to be neither cancelled nor diverted.
SELECT * FROM scheduled_flights WHERE cancelled <> 1 AND diverted <> 1
