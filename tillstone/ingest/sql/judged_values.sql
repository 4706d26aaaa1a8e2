-- Landed records and lines with their id, and whether their whole record is fit.
SELECT v.*,
    try_cast(try_cast(value ->> '$.id' AS DECIMAL(20, 0)) AS BIGINT) AS id,
    NOT EXISTS (
        SELECT 1 FROM refused_values r
        WHERE r.entity = v.entity AND r.fetch_id = v.fetch_id AND r.pos = v.pos
    ) AS fit
FROM landed_values v
