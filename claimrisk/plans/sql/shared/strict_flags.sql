-- The beneficiaries `people`, where only the known codes of a disease count.
SELECT
    BeneID,
    (RenalDiseaseIndicator = 'Y')::INT AS RenalDiseaseIndicator,
    COLUMNS('^NoOfMonths_'),
    (COLUMNS('^ChronicCond_.*') = 2)::INT AS '\0',
    COLUMNS('Annual')
FROM people
