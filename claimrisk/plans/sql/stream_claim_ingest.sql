WITH stacked AS $records
SELECT DISTINCT
    claim_type, Provider, BeneID, ClaimID, InscClaimAmtReimbursed, DeductibleAmtPaid,
    hospital_days, claim_days, disease_count, treatment_count
FROM $measured
