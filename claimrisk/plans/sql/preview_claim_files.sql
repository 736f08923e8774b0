SELECT file_name, record_no, ClaimID, BeneID, Provider, InscClaimAmtReimbursed FROM $records WHERE record_no <= 10
