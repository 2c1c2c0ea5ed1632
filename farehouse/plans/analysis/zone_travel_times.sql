WITH RECURSIVE links AS (
    SELECT pulocationid AS from_zone_id, dolocationid AS to_zone_id, median_minutes AS direct_minutes
    FROM route_matrix
    WHERE pulocationid <> dolocationid
      AND pulocationid IN (SELECT zone_id FROM zone_lookup) AND dolocationid IN (SELECT zone_id FROM zone_lookup)
), best (from_zone_id, to_zone_id, minutes) USING KEY (from_zone_id, to_zone_id) AS (
    FROM links
    UNION
    SELECT path.from_zone_id, link.to_zone_id, min(path.minutes + link.direct_minutes)
    FROM best path
    JOIN links link ON link.from_zone_id = path.to_zone_id AND link.to_zone_id <> path.from_zone_id
    LEFT JOIN recurring.best known ON known.from_zone_id = path.from_zone_id AND known.to_zone_id = link.to_zone_id
    WHERE known.minutes IS NULL OR path.minutes + link.direct_minutes < known.minutes
    GROUP BY path.from_zone_id, link.to_zone_id
)
FROM best LEFT JOIN links USING (from_zone_id, to_zone_id)
