WITH features AS $training_features,
contributions AS $contributions,
listed_values AS (SELECT Provider, list(contribution ORDER BY feature_pos) AS shap FROM contributions GROUP BY Provider)
SELECT
    Provider,
    shap[1] AS shap_IP_Claim_Count,
    shap[2] AS shap_IP_Benf_Count,
    shap[3] AS shap_Avg_IP_InscClaimAmtReimbursed,
    shap[4] AS shap_Avg_IP_DeductibleAmtPaid,
    shap[5] AS shap_Avg_IP_Number_of_Days_in_Hospital,
    shap[6] AS shap_Avg_IP_Claim_Days,
    shap[7] AS shap_Avg_IP_Unique_Disease_Count,
    shap[8] AS shap_Avg_IP_Unique_Treatment_Count,
    shap[9] AS shap_OP_Claim_Count,
    shap[10] AS shap_OP_Benf_Count,
    shap[11] AS shap_Avg_OP_InscClaimAmtReimbursed,
    shap[12] AS shap_Avg_OP_DeductibleAmtPaid,
    shap[13] AS shap_Avg_OP_Claim_Days,
    shap[14] AS shap_Avg_OP_Unique_Disease_Count,
    shap[15] AS shap_Avg_OP_Unique_Treatment_Count,
    shap[16] AS shap_Total_Beneficiaries,
    shap[17] AS shap_RenalDisease_Count,
    shap[18] AS shap_Alzheimer_Count,
    shap[19] AS shap_HeartFailure_Count,
    shap[20] AS shap_KidneyDisease_Count,
    shap[21] AS shap_Cancer_Count,
    shap[22] AS shap_Pulmonary_Count,
    shap[23] AS shap_Depression_Count,
    shap[24] AS shap_Diabetes_Count,
    shap[25] AS shap_IschemicHeart_Count,
    shap[26] AS shap_Osteoporosis_Count,
    shap[27] AS shap_RheumatoidArthritis_Count,
    shap[28] AS shap_Stroke_Count,
    shap[29] AS shap_Avg_PartA_Months,
    shap[30] AS shap_Avg_PartB_Months_Mode,
    shap[31] AS shap_Avg_IP_Reimbursement,
    shap[32] AS shap_Avg_IP_Deductible,
    shap[33] AS shap_Avg_OP_Reimbursement,
    shap[34] AS shap_Avg_OP_Deductible,
    probability AS predicted_fraud_prob,
    top_reason
FROM listed_values JOIN $scores USING (Provider) JOIN $top_reasons USING (Provider)
