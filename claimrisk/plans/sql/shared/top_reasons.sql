-- The strongest of each provider's `contributions`.
SELECT Provider, feature AS top_reason, contribution
FROM contributions
QUALIFY row_number() OVER (PARTITION BY Provider ORDER BY abs(contribution) DESC, feature_pos) = 1
