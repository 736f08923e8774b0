WITH raw AS (FROM outpatient) FROM $cleaned
