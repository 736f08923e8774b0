-- The table `features` with one row per provider and feature.
UNPIVOT (SELECT Provider, COLUMNS(* EXCLUDE (Provider))::DOUBLE AS '\0' FROM features)
ON COLUMNS(* EXCLUDE (Provider)) INTO NAME feature VALUE feature_value
