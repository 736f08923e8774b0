-- The raw claims `stacked` with their dates, lengths and numbers of codes.
SELECT
    *,
    InscClaimAmtReimbursed AS reimbursed,
    if(claim_type = 'inpatient', DischargeDay - AdmissionDay, NULL) AS hospital_days,
    ClaimEndDay - ClaimStartDay AS claim_days,
    list_count([*COLUMNS('^ClmDiagnosisCode_')]) AS disease_count,
    list_count([*COLUMNS('^ClmProcedureCode_')]) AS treatment_count
FROM (
    SELECT
        *,
        CASE WHEN regexp_full_match(COLUMNS('(.*)Dt'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND left(COLUMNS('(.*)Dt'), 4) BETWEEN '1678' AND '2261'
        THEN try_cast(COLUMNS('(.*)Dt') AS DATE) END AS '\1Day'
    FROM stacked
)
