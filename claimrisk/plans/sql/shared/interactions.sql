-- What each feature of the saved model does alone and each pair together, for the table `features`.
-- Every `team` of a leaf's features, as a bit mask, has a dividend: what it is worth beyond all smaller teams.
-- A pair gets 1 / (n - 1) of the dividend of each team of n that it is in. A feature gets 1 / n, less half of its pairs.
WITH steps AS (SELECT leaf, leaf_value, unnest(path, recursive := true) FROM $leaves),
players AS (
    SELECT
        leaf, leaf_value, feature, feature_pos,
        product(share) AS share,
        1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS own,
        count(*) OVER (PARTITION BY leaf) AS size
    FROM steps JOIN model_features USING (feature)
    GROUP BY leaf, leaf_value, feature, feature_pos
),
tests AS (
    SELECT Provider, leaf, feature, bool_and((feature_value <= threshold) = is_left) AS passes
    FROM $feature_values JOIN steps USING (feature)
    GROUP BY ALL
),
patterns AS (
    SELECT Provider, leaf, bit_or(own * passes::INT) AS passed FROM tests JOIN players USING (leaf, feature) GROUP BY ALL
),
teams AS (
    SELECT *, unnest(range(1, 1 << size)) AS team
    FROM players JOIN (SELECT DISTINCT leaf, passed FROM patterns) USING (leaf)
),
dividends AS (
    SELECT
        leaf, passed, team,
        bit_count(team) AS n,
        leaf_value * product(if(team & own > 0, (passed & own > 0)::INT - share, share)) AS dividend
    FROM teams
    GROUP BY leaf, leaf_value, passed, team
),
effects AS (
    SELECT leaf, passed, one.feature, other.feature AS other_feature, sum(dividend * CASE
        WHEN n = 1 THEN 1 WHEN one.feature = other.feature THEN 1 / n - 0.5 ELSE 1 / (n - 1) END
    ) AS effect
    FROM dividends JOIN players AS one USING (leaf) JOIN players AS other USING (leaf)
    WHERE team & one.own > 0 AND team & other.own > 0 AND one.feature_pos <= other.feature_pos
    GROUP BY ALL
),
parts AS (
    SELECT Provider, feature, other_feature, effect FROM patterns JOIN effects USING (leaf, passed)
    UNION ALL
    SELECT Provider, feature, feature, 0 FROM $feature_values JOIN model_features USING (feature)
)
SELECT Provider, feature, other_feature, sum(effect) AS contribution FROM parts GROUP BY ALL
