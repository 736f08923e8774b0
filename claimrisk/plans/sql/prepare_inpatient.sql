SELECT
    Provider,
    BeneID,
    ClaimID AS IP_ClaimID,
    InscClaimAmtReimbursed AS IP_InscClaimAmtReimbursed,
    DeductibleAmtPaid AS IP_DeductibleAmtPaid,
    hospital_days AS IP_Number_of_Days_in_Hospital,
    claim_days AS IP_Claim_Days,
    disease_count AS IP_Unique_Disease_Count,
    treatment_count AS IP_Unique_Treatment_Count
FROM $claims
WHERE claim_type = 'inpatient'
