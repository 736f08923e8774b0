SELECT Provider, coalesce(COLUMNS(* EXCLUDE (Provider)), 0) AS '\0' FROM $features_with_gaps
