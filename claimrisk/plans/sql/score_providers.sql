SELECT Provider, prediction AS predictions, Fraud_Probability FROM $unlabelled_scores
