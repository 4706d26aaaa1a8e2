-- The user snapshots that pass validation.
SELECT snapshot_id, actual_count
FROM check_manifest_count
WHERE verdict = 'ok'
    AND snapshot_id NOT IN (SELECT fetch_id FROM refused_values WHERE entity = 'snapshots')
