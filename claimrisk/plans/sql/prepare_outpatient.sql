SELECT
    Provider,
    BeneID,
    ClaimID AS OP_ClaimID,
    InscClaimAmtReimbursed AS OP_InscClaimAmtReimbursed,
    DeductibleAmtPaid AS OP_DeductibleAmtPaid,
    claim_days AS OP_Claim_Days,
    disease_count AS OP_Unique_Disease_Count,
    treatment_count AS OP_Unique_Treatment_Count
FROM $claims
WHERE claim_type = 'outpatient'
