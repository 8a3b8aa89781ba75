-- The valid attendance events, without their time of entry.
-- uses: counted_attendance
SELECT * EXCLUDE (recorded_at) FROM counted_attendance
