FROM $outpatient
