-- The table `raw` with its missing values as null.
SELECT if(COLUMNS(*)::VARCHAR IN $missing_markers, NULL, COLUMNS(*)) AS '\0' FROM raw
