SELECT file_name, record_no, claim_type, ClaimID, Provider, InscClaimAmtReimbursed AS reimbursed, Fraud_Probability
FROM $records JOIN $unlabelled_scores USING (Provider)
WHERE prediction = 1
