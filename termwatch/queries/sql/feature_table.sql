-- The snapshot of week 4.
-- uses: weekly_snapshots
SELECT * EXCLUDE (week_number) FROM weekly_snapshots WHERE week_number = 4
