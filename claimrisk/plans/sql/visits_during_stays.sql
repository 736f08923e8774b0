WITH claims AS $claims
SELECT ClaimID, Provider, BeneID, ClaimStartDay AS start_date, reimbursed
FROM claims AS visit
WHERE claim_type = 'outpatient' AND EXISTS (
    FROM claims AS stay
    WHERE stay.BeneID = visit.BeneID
        AND stay.AdmissionDay < visit.ClaimStartDay
        AND visit.ClaimStartDay < stay.DischargeDay
)
