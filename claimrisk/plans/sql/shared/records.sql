WITH lines AS $file_lines,
raw AS (
    SELECT
        body.file_name,
        body.record_no,
        body.claim_type,
        body.received_at,
        body.fields[list_position(header.fields, 'ClaimID')] AS ClaimID,
        body.fields[list_position(header.fields, 'BeneID')] AS BeneID,
        body.fields[list_position(header.fields, 'Provider')] AS Provider,
        body.fields[list_position(header.fields, 'ClaimStartDt')] AS ClaimStartDt,
        body.fields[list_position(header.fields, 'ClaimEndDt')] AS ClaimEndDt,
        body.fields[list_position(header.fields, 'AdmissionDt')] AS AdmissionDt,
        body.fields[list_position(header.fields, 'DischargeDt')] AS DischargeDt,
        body.fields[list_position(header.fields, 'InscClaimAmtReimbursed')] AS InscClaimAmtReimbursed,
        body.fields[list_position(header.fields, 'DeductibleAmtPaid')] AS DeductibleAmtPaid,
        body.fields[list_position(header.fields, 'AttendingPhysician')] AS AttendingPhysician,
        body.fields[list_position(header.fields, 'OperatingPhysician')] AS OperatingPhysician,
        body.fields[list_position(header.fields, 'OtherPhysician')] AS OtherPhysician,
        body.fields[list_position(header.fields, 'ClmAdmitDiagnosisCode')] AS ClmAdmitDiagnosisCode,
        body.fields[list_position(header.fields, 'DiagnosisGroupCode')] AS DiagnosisGroupCode,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_1')] AS ClmDiagnosisCode_1,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_2')] AS ClmDiagnosisCode_2,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_3')] AS ClmDiagnosisCode_3,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_4')] AS ClmDiagnosisCode_4,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_5')] AS ClmDiagnosisCode_5,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_6')] AS ClmDiagnosisCode_6,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_7')] AS ClmDiagnosisCode_7,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_8')] AS ClmDiagnosisCode_8,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_9')] AS ClmDiagnosisCode_9,
        body.fields[list_position(header.fields, 'ClmDiagnosisCode_10')] AS ClmDiagnosisCode_10,
        body.fields[list_position(header.fields, 'ClmProcedureCode_1')] AS ClmProcedureCode_1,
        body.fields[list_position(header.fields, 'ClmProcedureCode_2')] AS ClmProcedureCode_2,
        body.fields[list_position(header.fields, 'ClmProcedureCode_3')] AS ClmProcedureCode_3,
        body.fields[list_position(header.fields, 'ClmProcedureCode_4')] AS ClmProcedureCode_4,
        body.fields[list_position(header.fields, 'ClmProcedureCode_5')] AS ClmProcedureCode_5,
        body.fields[list_position(header.fields, 'ClmProcedureCode_6')] AS ClmProcedureCode_6
    FROM lines AS body JOIN lines AS header USING (file_name)
    WHERE header.record_no = 0 AND body.record_no > 0
)
SELECT * REPLACE (
    nullif(regexp_extract(InscClaimAmtReimbursed, '^-?[0-9]+(\.[0-9]+)?\z'), '')::DOUBLE AS InscClaimAmtReimbursed,
    nullif(regexp_extract(DeductibleAmtPaid, '^-?[0-9]+(\.[0-9]+)?\z'), '')::DOUBLE AS DeductibleAmtPaid
)
FROM $cleaned
