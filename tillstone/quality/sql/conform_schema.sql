SELECT * EXCLUDE (entity) FROM refused_values WHERE entity != 'snapshots'
