WITH raw AS (FROM inpatient) FROM $cleaned
