WITH raw AS (FROM providers) FROM $cleaned
