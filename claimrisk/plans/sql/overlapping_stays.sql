WITH stays AS (
    SELECT DISTINCT BeneID, ClaimID, Provider, AdmissionDay, DischargeDay FROM $claims WHERE hospital_days IS NOT NULL
)
SELECT
    BeneID,
    a.ClaimID AS claim_a,
    b.ClaimID AS claim_b,
    a.Provider AS provider_a,
    b.Provider AS provider_b,
    least(a.DischargeDay, b.DischargeDay) - greatest(a.AdmissionDay, b.AdmissionDay) AS overlap_days
FROM stays AS a JOIN stays AS b USING (BeneID)
WHERE a.ClaimID < b.ClaimID AND overlap_days > 0
