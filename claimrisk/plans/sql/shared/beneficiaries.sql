WITH raw AS (FROM beneficiaries) FROM $cleaned
