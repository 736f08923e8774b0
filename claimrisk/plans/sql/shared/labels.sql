SELECT Provider, coalesce(PotentialFraud = 'Yes', false)::INT AS label FROM providers
