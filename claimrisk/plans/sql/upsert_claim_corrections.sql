SELECT
    claim_type, ClaimID, Provider, BeneID, ClaimStartDt, InscClaimAmtReimbursed, DeductibleAmtPaid, file_name, record_no
FROM $records
WHERE ClaimID IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY claim_type, ClaimID ORDER BY received_at DESC, file_name DESC, record_no DESC
)
