WITH RECURSIVE links AS (
    SELECT DISTINCT Provider, AttendingPhysician FROM $claims SEMI JOIN providers USING (Provider)
),
edges AS (
    SELECT DISTINCT a.Provider, b.Provider AS neighbour FROM links AS a JOIN links AS b USING (AttendingPhysician)
),
reach AS (
    SELECT Provider, Provider AS origin FROM providers
    UNION
    SELECT neighbour, origin FROM reach JOIN edges USING (Provider) WHERE origin < neighbour
)
SELECT
    Provider,
    network_id,
    count(*) OVER (PARTITION BY network_id) AS network_size,
    (sum(label) OVER (PARTITION BY network_id))::BIGINT AS network_frauds
FROM (SELECT Provider, min(origin) AS network_id FROM reach GROUP BY Provider) JOIN $labels USING (Provider)
