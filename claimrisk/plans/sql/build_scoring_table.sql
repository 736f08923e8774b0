FROM $scoring_features
