WITH counts AS (
    SELECT
        label,
        class_weight,
        count(Provider) AS own,
        sum(count(Provider)) OVER () AS total,
        (total + 4) // 5 AS places
    FROM (VALUES (0, 0.1::DOUBLE), (1, 0.9::DOUBLE)) AS classes (label, class_weight) LEFT JOIN $labels USING (label)
    GROUP BY label, class_weight
),
quotas AS (
    SELECT *, own * places // total + (
        row_number() OVER (ORDER BY own * places % total DESC, label) <= places - sum(own * places // total) OVER ()
    )::INT AS held_out
    FROM counts
),
sizes AS (
    SELECT
        unnest(['all', 'train', 'test']) AS split,
        label,
        unnest([own, own - held_out, held_out])::BIGINT AS provider_count,
        class_weight
    FROM quotas
)
SELECT *, provider_count * class_weight AS total_weight FROM sizes
