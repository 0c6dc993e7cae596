-- Links added to or removed from the directory between consecutive snapshots.
WITH p AS (SELECT DISTINCT snapshot_date, link FROM dealer_records),
dts AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
        FROM (SELECT DISTINCT snapshot_date FROM dealer_records)),
added AS (
  SELECT dts.snapshot_date, p.link, 'added' AS change FROM dts JOIN p USING (snapshot_date)
  WHERE dts.prev_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_date = dts.prev_date AND q.link = p.link)
),
removed AS (
  SELECT dts.snapshot_date, p.link, 'removed' AS change FROM dts JOIN p ON p.snapshot_date = dts.prev_date
  WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_date = dts.snapshot_date AND q.link = p.link)
)
SELECT * FROM added UNION ALL SELECT * FROM removed
