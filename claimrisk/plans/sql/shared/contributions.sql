-- The Shapley values of the saved model for the table `features`, summed leaf by leaf over all sets of known features.
-- A set of a leaf's features is a bit mask: `known` is the coalition, and `passed` those whose splits a row passes.
WITH steps AS (SELECT leaf, leaf_value, unnest(path, recursive := true) FROM $leaves),
players AS (
    SELECT
        leaf, leaf_value, feature,
        product(share) AS share,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS own,
        count(*) OVER (PARTITION BY leaf) AS size
    FROM steps
    GROUP BY leaf, leaf_value, feature
),
coalitions AS (
    SELECT *, unnest(range(1 << size)) AS known FROM (SELECT *, unnest(range(1 << size)) AS passed FROM players)
),
worths AS (
    SELECT leaf, passed, known, leaf_value * product(if(known & own > 0, (passed & own > 0)::INT, share)) AS worth
    FROM coalitions
    GROUP BY leaf, leaf_value, passed, known
),
effects AS (
    SELECT c.leaf, c.passed, feature, sum(
        (after.worth - before.worth)
        * factorial(bit_count(c.known)) * factorial((size - bit_count(c.known) - 1)::INT) / factorial(size::INT)
    ) AS effect
    FROM coalitions AS c
    JOIN worths AS before USING (leaf, passed, known)
    JOIN worths AS after ON after.leaf = c.leaf AND after.passed = c.passed AND after.known = c.known + own
    WHERE c.known & own = 0
    GROUP BY ALL
),
tests AS (
    SELECT Provider, leaf, feature, bool_and((feature_value <= threshold) = is_left) AS passes
    FROM $feature_values JOIN steps USING (feature)
    GROUP BY ALL
),
patterns AS (
    SELECT Provider, leaf, sum(own * passes::INT) AS passed FROM tests JOIN players USING (leaf, feature) GROUP BY ALL
),
totals AS (SELECT Provider, feature, sum(effect) AS total FROM patterns JOIN effects USING (leaf, passed) GROUP BY ALL)
SELECT Provider, feature, feature_pos, feature_value, coalesce(total, 0) AS contribution
FROM $feature_values JOIN model_features USING (feature) LEFT JOIN totals USING (Provider, feature)
