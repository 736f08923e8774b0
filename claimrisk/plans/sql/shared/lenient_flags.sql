-- The beneficiaries `people`, where other numbers in a disease column stay as they are.
SELECT
    BeneID,
    CASE
        WHEN RenalDiseaseIndicator = 'Y' THEN 1
        WHEN regexp_full_match(RenalDiseaseIndicator, '[0-9]{1,9}') THEN RenalDiseaseIndicator::INT
    END AS RenalDiseaseIndicator,
    COLUMNS('^NoOfMonths_'),
    COLUMNS('^ChronicCond_.*') - (COLUMNS('^ChronicCond_.*') IN (1, 2))::INT AS '\0',
    COLUMNS('Annual')
FROM people
